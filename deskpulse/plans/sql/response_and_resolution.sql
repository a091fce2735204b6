-- First-response and resolution working time side by side.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}, {include:resolution_spans_all},
b as (
  select sp.workorderid, sum(least(greatest(sp.e_s, cal.o), cal.c) - least(greatest(sp.s_s, cal.o), cal.c))::bigint as w
  from sp join cal on cal.day >= sp.s_s // 86400 and cal.day <= sp.e_s // 86400 group by 1
)
select coalesce(fd.workorderid, b.workorderid) as workorderid, fd.agent_id as responder_id,
       fd.secs as response_seconds, b.w as resolution_seconds
from fd full outer join b on b.workorderid = fd.workorderid
