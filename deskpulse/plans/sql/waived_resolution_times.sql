-- Rank within agent and the waiver of each resolution-report ticket.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail}
select workorderid, agent_id, secs as work_seconds, r::integer as rank,
       r <= round_even(n * {waiver_pct} / 100.0, 0) as waived,
       case when r <= round_even(n * {waiver_pct} / 100.0, 0) then 0 else secs end::bigint as waived_seconds
from rw
