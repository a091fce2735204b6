-- Points with request, linked and escalated measures per state row.
with p as (
  select s.*, coalesce(round_even(f.udf_double3, 0)::bigint, 1) as pts
  from workorderstates s left join workorder_fields f on f.workorderid = s.workorderid
)
select workorderid, pts as points,
       case when categoryid in ({excluded}) then 0 else pts end as request_points,
       case when coalesce(haslinkedrequest, false) or linkedworkorderid is not null then pts else 0 end as linked_points,
       case when statusid = {escalated} then pts else 0 end as escalated_points
from p
