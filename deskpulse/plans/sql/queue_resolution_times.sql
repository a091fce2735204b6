-- Mean and max resolution time per current team queue and month.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail}
select q.queueid, strftime(date '1970-01-01' + cast(rd.e_s // 86400 as integer), '%Y-%m') as month, count(*) as tickets,
       (sign(sum(rd.secs)) * (abs(sum(rd.secs)) // count(*)))::bigint as mean_seconds, max(rd.secs) as max_seconds
from rd join workorder_queue q on q.workorderid = rd.workorderid group by 1, 2
