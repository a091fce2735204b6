-- Rows read, kept, repeated and quarantined per table of the validated load.
with t(table_name, rows_read, distinct_rows, bad) as (
  select 'workorder', (select count(*) from workorder), (select count(*) from (select distinct * from workorder)),
         (select count(*) from (select distinct * from workorder) x where workorderid is null or requesterid is null or createdtime is null)
  union all select 'workorderstates', (select count(*) from workorderstates), (select count(*) from (select distinct * from workorderstates)),
         (select count(*) from (select distinct * from workorderstates) x where workorderid is null or statusid is null or priorityid is null)
  union all select 'workorder_queue', (select count(*) from workorder_queue), (select count(*) from (select distinct * from workorder_queue)),
         (select count(*) from (select distinct * from workorder_queue) x where workorderid is null or queueid is null)
  union all select 'workorder_fields', (select count(*) from workorder_fields), (select count(*) from (select distinct * from workorder_fields)),
         (select count(*) from (select distinct * from workorder_fields) x where workorderid is null)
  union all select 'workorderhistory', (select count(*) from workorderhistory), (select count(*) from (select distinct * from workorderhistory)),
         (select count(*) from (select distinct * from workorderhistory) x
          where historyid is null or workorderid is null or operation is null or operationownerid is null or operationtime is null
             or workorderid not in (select workorderid from workorder))
  union all select 'workorderhistorydiff', (select count(*) from workorderhistorydiff), (select count(*) from (select distinct * from workorderhistorydiff)),
         (select count(*) from (select distinct * from workorderhistorydiff) x where historyid is null or columnname is null)
  union all select 'taskdetails', (select count(*) from taskdetails), (select count(*) from (select distinct * from taskdetails)),
         (select count(*) from (select distinct * from taskdetails) x where taskid is null or createdtime is null)
  union all select 'sduser', (select count(*) from sduser), (select count(*) from (select distinct * from sduser)),
         (select count(*) from (select distinct * from sduser) x where userid is null or lastname is null)
  union all select 'categorydefinition', (select count(*) from categorydefinition), (select count(*) from (select distinct * from categorydefinition)),
         (select count(*) from (select distinct * from categorydefinition) x where categoryid is null or categoryname is null or isdeleted is null)
  union all select 'holidaydefinition', (select count(*) from holidaydefinition), (select count(*) from (select distinct * from holidaydefinition)),
         (select count(*) from (select distinct * from holidaydefinition) x where holidaydate is null)
)
select table_name, rows_read, distinct_rows - bad as rows_kept, rows_read - distinct_rows as rows_repeated, bad as rows_quarantined from t
