-- Team operations on calendar days, on off-days and outside working hours.
with {include:calendar},
h as (select distinct historyid, operationownerid, operationtime // 1000 + {offset} as ls from workorderhistory
      where operationownerid in ({agents}))
select h.operationownerid as agent_id, count(*) as operations,
       count(*) filter (where cal.c - cal.o = {off_close} - {off_open} and cal.o % 86400 = {off_open}) as off_day,
       count(*) filter (where h.ls < cal.o or h.ls >= cal.c) as after_hours
from h join cal on cal.day = h.ls // 86400 group by 1
