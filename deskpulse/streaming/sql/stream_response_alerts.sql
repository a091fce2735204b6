-- When each overdue ticket's working time first exceeded its priority's target.
with late as (select * from {statement:stream_overdue_responses}), {include:calendar}, touched as (
  select workorderid, priorityid, start_second, responseseconds as target, case when agent_id is not null
         then end_second end as answered_second
  from late join sladefinition using (priorityid)
  left join (select workorderid, end_second from {statement:first_response_per_ticket}) using (workorderid)
), days as (
  -- Working seconds from the start to the close of each day.
  select t.*, c, sum(c - least(greatest(start_second, o), c)) over (partition by workorderid order by day) as done
  from touched t join cal on day >= start_second // 86400
)
select workorderid, priorityid, ownerid, min(c - (done - target - 1))::bigint as alert_second, answered_second
from days join workorderstates using (workorderid, priorityid) where done > target
group by workorderid, priorityid, ownerid, answered_second
