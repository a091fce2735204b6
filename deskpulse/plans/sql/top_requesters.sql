-- The twenty requesters who opened the most tickets.
with c as (select requesterid, count(*) as tickets from workorder group by 1),
r as (select row_number() over (order by tickets desc, requesterid)::integer as rank, requesterid, tickets from c)
select r.rank, r.requesterid, u.lastname || ' ' || u.firstname as requester_name, r.tickets
from r left join sduser u on u.userid = r.requesterid where r.rank <= 20
