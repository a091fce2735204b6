-- Working seconds from clock start to resolution of every resolved ticket.
with {include:calendar}, {include:queue_entry}, {include:resolution_spans_all},
b as (
  select sp.workorderid, sum(least(greatest(sp.e_s, cal.o), cal.c) - least(greatest(sp.s_s, cal.o), cal.c))::bigint as w
  from sp join cal on cal.day >= sp.s_s // 86400 and cal.day <= sp.e_s // 86400 group by 1
)
select workorderid, w as work_seconds,
       printf('%s00 %02d:%02d:%02d', case when w < 0 then '-' else '' end, abs(w) // 3600, (abs(w) // 60) % 60, abs(w) % 60) as work_time
from b
