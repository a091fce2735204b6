-- Mean resolution time and escalated tickets per category.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail}
select s.categoryid, cd.categoryname, count(*) as tickets,
       (sign(sum(rd.secs)) * (abs(sum(rd.secs)) // count(*)))::bigint as mean_seconds,
       count(*) filter (where s.statusid = {escalated}) as escalated
from rd join workorderstates s on s.workorderid = rd.workorderid
left join categorydefinition cd on cd.categoryid = s.categoryid group by 1, 2
