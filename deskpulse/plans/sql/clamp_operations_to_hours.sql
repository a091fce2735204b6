-- Team operations' local seconds moved into their calendar day's working hours.
with {include:calendar},
h as (select distinct historyid, operationtime // 1000 + {offset} as ls from workorderhistory
      where operationownerid in ({agents}))
select h.historyid, h.ls as local_second, least(greatest(h.ls, cal.o), cal.c) as clamped_second
from h join cal on cal.day = h.ls // 86400
