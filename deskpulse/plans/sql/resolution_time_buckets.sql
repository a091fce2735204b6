-- Resolution-report tickets per agent and whole-hour bucket.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail}
select agent_id, (case when secs < 0 then -1 else least(secs // 3600, 48) end)::integer as bucket, count(*) as tickets
from rd group by 1, 2
