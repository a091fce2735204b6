-- Each ticket with the last resolved other one of its person and category in the seven days before it.
with t as (select * from workorder join workorderstates using (workorderid))
select b.workorderid, a.workorderid as previous_id, a.ownerid as previous_ownerid, b.createdtime - a.resolvedtime as gap_ms
from t b join t a on a.requesterid = b.requesterid and a.categoryid = b.categoryid and a.workorderid <> b.workorderid
where coalesce(a.resolvedtime, 0) <> 0 and b.createdtime - a.resolvedtime between 0 and 604800000
qualify row_number() over (partition by b.workorderid order by a.resolvedtime desc, a.workorderid desc) = 1
