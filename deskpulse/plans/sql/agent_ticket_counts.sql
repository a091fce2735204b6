-- Per agent: resolution-report tickets and the waiver quota.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail}
select agent_id, count(*) as tickets, round_even(count(*) * {waiver_pct} / 100.0, 0)::bigint as quota
from rd group by 1
