-- All closed tickets and tasks as work items.
select '{request_prefix}' || w.workorderid as item_label, s.ownerid, w.resolvedtime as closed_ms,
       strftime(date '1970-01-01' + cast((w.resolvedtime // 1000 + {offset}) // 86400 as integer), '%Y.%m.%d') as done_date
from workorder w left join workorderstates s on s.workorderid = w.workorderid
where w.resolvedtime is not null and w.resolvedtime <> 0
union all
select '{task_prefix}' || taskid, ownerid, actualendtime,
       strftime(date '1970-01-01' + cast((actualendtime // 1000 + {offset}) // 86400 as integer), '%Y.%m.%d')
from taskdetails where actualendtime is not null and actualendtime <> 0
