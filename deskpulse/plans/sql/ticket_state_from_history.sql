-- Latest status, owner and queue from the change log next to the state tables.
with c as (
  select distinct h.workorderid, h.historyid, h.operationtime, d.columnname, d.current_value
  from workorderhistorydiff d join workorderhistory h on h.historyid = d.historyid
  where d.columnname in ('STATUSID', 'OWNERID', 'QUEUEID')
), r as (
  select *, row_number() over (partition by workorderid, columnname
                               order by operationtime desc, historyid desc, current_value desc nulls last) as rn
  from c
), l as (
  select workorderid,
         max(current_value) filter (where columnname = 'STATUSID' and rn = 1) as log_status,
         max(current_value) filter (where columnname = 'OWNERID' and rn = 1) as log_owner,
         max(current_value) filter (where columnname = 'QUEUEID' and rn = 1) as log_queue
  from r group by 1
)
select l.workorderid, l.log_status, l.log_owner, l.log_queue,
       s.statusid::varchar as state_status, s.ownerid::varchar as state_owner, q.queueid::varchar as state_queue,
       (l.log_status is null or l.log_status = coalesce(s.statusid::varchar, chr(1)))
       and (l.log_owner is null or l.log_owner = coalesce(s.ownerid::varchar, chr(1)))
       and (l.log_queue is null or l.log_queue = coalesce(q.queueid::varchar, chr(1))) as matches
from l left join workorderstates s on s.workorderid = l.workorderid
left join workorder_queue q on q.workorderid = l.workorderid
