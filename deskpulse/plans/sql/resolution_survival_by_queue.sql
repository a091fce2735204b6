-- Per queue and whole hour of working time: tickets at risk, resolved, and the product-limit share still open.
with {include:calendar}, {include:queue_entry}, t as (
  select workorderid, queueid, createdtime, coalesce(resolvedtime, 0) <> 0 as ended,
         case when coalesce(resolvedtime, 0) <> 0 then resolvedtime else (select max(createdtime) from workorder) end as e
  from workorder join workorder_queue using (workorderid)
), sp as (
  select workorderid, queueid, ended, e // 1000 + {offset} as e_s,
         case when e // 1000 > first_entry_ms // 1000 then first_entry_ms else createdtime end // 1000 + {offset} as s_s
  from t left join entry using (workorderid)
), aged as (
  select queueid, ended, sum(least(greatest(e_s, o), c) - least(greatest(s_s, o), c))::bigint as secs
  from sp join cal on day between s_s // 86400 and e_s // 86400 group by workorderid, queueid, ended
), a as (select queueid, ended, secs // 3600 as age from aged where secs >= 0)
select x.queueid, x.age as age_hours, (select count(*) from a where a.queueid = x.queueid and a.age >= x.age) as at_risk,
       x.resolved, product(1 - x.resolved / (select count(*) from a where a.queueid = x.queueid and a.age >= x.age))
                   over (partition by x.queueid order by x.age) as open_share
from (select queueid, age, count(*) as resolved from a where ended group by all) x
