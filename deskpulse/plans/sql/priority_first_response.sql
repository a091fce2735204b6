-- Mean first-response time per priority and month of clock start.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}
select s.priorityid, strftime(date '1970-01-01' + cast(fd.s_s // 86400 as integer), '%Y-%m') as month, count(*) as tickets,
       (sign(sum(fd.secs)) * (abs(sum(fd.secs)) // count(*)))::bigint as mean_seconds
from fd join workorderstates s on s.workorderid = fd.workorderid group by 1, 2
