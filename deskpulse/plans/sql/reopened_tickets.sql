-- Tickets moved from a resolved or closed status back to an unfinished one.
with c as (
  select distinct h.workorderid, h.historyid, h.operationtime, d.current_value
  from workorderhistorydiff d join (select distinct historyid, workorderid, operationtime from workorderhistory) h
    on h.historyid = d.historyid
  where d.columnname = 'STATUSID'
), o as (
  select *, row_number() over (partition by workorderid order by operationtime, historyid, current_value nulls first) as seq
  from c
), r as (
  select a.workorderid, b.operationtime as reopen_ms
  from o a join o b on b.workorderid = a.workorderid and b.seq = a.seq + 1
  where a.current_value in ('3', '4') and b.current_value is not null and b.current_value not in ('3', '4')
)
select r.workorderid, count(*) as reopens, max(r.reopen_ms) as last_reopen_ms, any_value(s.ownerid) as ownerid
from r left join workorderstates s on s.workorderid = r.workorderid group by r.workorderid
