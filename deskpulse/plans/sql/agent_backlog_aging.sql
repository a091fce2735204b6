-- Open team-owned tickets by whole hours of working time since clock start, as of the latest creation.
with {include:calendar}, {include:queue_entry},
a as (select max(createdtime) as as_of from workorder),
o as (
  select w.workorderid, s.ownerid as agent_id, u.lastname || ' ' || u.firstname as agent_name,
         a.as_of // 1000 + {offset} as e_s,
         case when e.first_entry_ms is not null and a.as_of // 1000 > e.first_entry_ms // 1000
              then e.first_entry_ms // 1000 + {offset} else w.createdtime // 1000 + {offset} end as s_s
  from workorder w join a on w.createdtime <= a.as_of
  join workorderstates s on s.workorderid = w.workorderid
  join sduser u on u.userid = s.ownerid
  left join entry e on e.workorderid = w.workorderid
  where (w.resolvedtime is null or w.resolvedtime = 0) and s.ownerid in ({agents})
), b as (
  select o.workorderid, o.agent_id, o.agent_name,
         sum(least(greatest(o.e_s, cal.o), cal.c) - least(greatest(o.s_s, cal.o), cal.c))::bigint as secs
  from o join cal on cal.day >= o.s_s // 86400 and cal.day <= o.e_s // 86400 group by all
)
select agent_id, agent_name, (case when secs < 0 then -1 else least(secs // 3600, 48) end)::integer as bucket,
       count(*) as tickets
from b group by 1, 2, 3
