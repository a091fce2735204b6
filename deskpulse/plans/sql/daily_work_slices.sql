-- Working seconds of each resolution span on each calendar day it covers.
with {include:calendar}, {include:queue_entry}, {include:resolution_spans_all}
select sp.workorderid, date '1970-01-01' + cast(cal.day as integer) as day,
       (least(greatest(sp.e_s, cal.o), cal.c) - least(greatest(sp.s_s, cal.o), cal.c))::bigint as slice_seconds
from sp join cal on cal.day >= sp.s_s // 86400 and cal.day <= sp.e_s // 86400
