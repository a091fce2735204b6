-- Open tickets per owning team agent, those in team queues, and the oldest creation date.
select s.ownerid as agent_id, u.lastname || ' ' || u.firstname as agent_name, count(*) as open_tickets,
       count(*) filter (where q.queueid in ({queues})) as in_team_queues,
       min(date '1970-01-01' + cast((w.createdtime // 1000 + {offset}) // 86400 as integer)) as oldest_created
from workorder w join workorderstates s on s.workorderid = w.workorderid
join sduser u on u.userid = s.ownerid
left join workorder_queue q on q.workorderid = w.workorderid
where (w.resolvedtime is null or w.resolvedtime = 0) and s.ownerid in ({agents})
group by 1, 2
