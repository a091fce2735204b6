-- Tickets with a state row joined to queue, points field and owner name.
select w.workorderid, w.createdbyid, w.createdtime, w.resolvedtime, s.ownerid,
       u.lastname || ' ' || u.firstname as owner_name, s.categoryid, s.statusid, q.queueid, f.udf_double3
from workorder w join workorderstates s on s.workorderid = w.workorderid
left join workorder_queue q on q.workorderid = w.workorderid
left join workorder_fields f on f.workorderid = w.workorderid
left join sduser u on u.userid = s.ownerid
