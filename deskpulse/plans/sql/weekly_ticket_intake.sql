-- Tickets opened, resolved and escalated per local ISO week and opener kind.
with t as (
  select date '1970-01-01' + cast((w.createdtime // 1000 + {offset}) // 86400 as integer) as d,
         coalesce(w.createdbyid in ({agents}), false) as opened_by_team,
         w.resolvedtime, s.statusid
  from workorder w left join workorderstates s on s.workorderid = w.workorderid
)
select cast(date_trunc('week', d) as date) as week_start, opened_by_team, count(*) as opened,
       count(*) filter (where resolvedtime is not null and resolvedtime <> 0) as resolved,
       count(*) filter (where statusid = {escalated}) as escalated
from t group by 1, 2
