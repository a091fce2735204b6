-- Counts of each known defect of the raw tables.
select 'repeated_history' as rule, ((select count(*) from workorderhistory) - (select count(*) from (select distinct * from workorderhistory)))::bigint as offending_rows
union all select 'history_unknown_ticket', (select count(*) from workorderhistory h where h.workorderid not in (select workorderid from workorder))
union all select 'diff_unknown_history', (select count(*) from workorderhistorydiff d where d.historyid not in (select historyid from workorderhistory))
union all select 'operation_before_creation', (select count(*) from (select distinct h.historyid from workorderhistory h join workorder w on w.workorderid = h.workorderid where h.operationtime < w.createdtime))
union all select 'reversed_resolution', (select count(*) from workorder where resolvedtime is not null and resolvedtime <> 0 and resolvedtime < createdtime)
union all select 'ticket_without_state', (select count(*) from workorder where workorderid not in (select workorderid from workorderstates))
union all select 'undefined_category', (select count(*) from workorderstates where categoryid is not null and categoryid not in (select categoryid from categorydefinition))
union all select 'dangling_link', (select count(*) from workorderstates where linkedworkorderid is not null and linkedworkorderid not in (select workorderid from workorder))
union all select 'repeated_holiday', ((select count(*) from holidaydefinition) - (select count(distinct holidaydate) from holidaydefinition))::bigint
