-- Rounded story points of every ticket.
select w.workorderid, coalesce(round_even(f.udf_double3, 0)::bigint, 1) as points
from workorder w left join workorder_fields f on f.workorderid = w.workorderid
