-- Tickets met, late and overdue against their due time, per owning team agent and month.
select s.ownerid as agent_id,
       strftime(date '1970-01-01' + cast((w.duebytime // 1000 + {offset}) // 86400 as integer), '%Y-%m') as month,
       count(*) as tickets,
       count(*) filter (coalesce(w.resolvedtime, 0) <> 0 and w.resolvedtime <= w.duebytime) as met,
       count(*) filter (coalesce(w.resolvedtime, 0) <> 0 and w.resolvedtime > w.duebytime) as late,
       count(*) filter (coalesce(w.resolvedtime, 0) = 0 and w.duebytime < (select max(createdtime) from workorder)) as overdue
from workorder w join workorderstates s using (workorderid)
where w.duebytime is not null and s.ownerid in ({agents}) group by all
