-- Tickets, resolved tickets and mean first-response time per requester.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}
select w.requesterid, count(*) as tickets,
       count(*) filter (where w.resolvedtime is not null and w.resolvedtime <> 0) as resolved,
       case when count(fd.secs) > 0 then (sign(sum(fd.secs)) * (abs(sum(fd.secs)) // count(fd.secs)))::bigint end as mean_response_seconds
from workorder w left join fd on fd.workorderid = w.workorderid group by 1
