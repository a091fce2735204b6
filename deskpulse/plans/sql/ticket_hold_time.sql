-- Working time of resolved tickets, and the part of it during which the status was 2 (on hold).
with {include:calendar}, {include:queue_entry}, {include:resolution_spans_all},
held as (
  select workorderid, valid_from_ms // 1000 + {offset} as f, coalesce(valid_to_ms // 1000 + {offset}, 99999999999) as t
  from {statement:ticket_status_history} where status = '2'
), d as (
  select sp.workorderid, sp.s_s, sp.e_s, cal.o, cal.c
  from sp join cal on cal.day >= sp.s_s // 86400 and cal.day <= sp.e_s // 86400
), work as (
  select workorderid, sum(least(greatest(e_s, o), c) - least(greatest(s_s, o), c))::bigint as w from d group by 1
), hold as (
  select workorderid, sum(greatest(0, least(e_s, c, t) - greatest(s_s, o, f)))::bigint as h
  from d join held using (workorderid) group by 1
)
select workorderid, w as work_seconds, coalesce(h, 0)::bigint as hold_seconds, (w - coalesce(h, 0))::bigint as net_seconds
from work left join hold using (workorderid)
