-- Owner changes per ticket: count, distinct owners, latest owner.
with c as (
  select distinct d.historyid, h.workorderid, h.operationtime, d.current_value
  from workorderhistorydiff d join (select distinct historyid, workorderid, operationtime from workorderhistory) h
    on h.historyid = d.historyid
  where d.columnname = 'OWNERID'
), ops as (
  select workorderid, historyid, operationtime, max(current_value) as v from c group by 1, 2, 3
), last as (
  select workorderid, v, row_number() over (partition by workorderid order by operationtime desc, historyid desc) as rn from ops
)
select o.workorderid, count(*) as changes,
       (select count(distinct current_value) from c where c.workorderid = o.workorderid) as owners,
       any_value(l.v) as last_owner
from ops o join last l on l.workorderid = o.workorderid and l.rn = 1 group by o.workorderid
