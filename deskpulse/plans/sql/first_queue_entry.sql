-- Each ticket's first team-queue entry and number of entries.
with e as (
  select distinct h.historyid, h.workorderid, h.operationtime
  from workorderhistory h join workorderhistorydiff d on d.historyid = h.historyid
  where d.columnname = 'QUEUEID' and d.current_value in ({queue_texts})
)
select w.workorderid, min(e.operationtime) as first_entry_ms, count(e.historyid) as entries
from workorder w left join e on e.workorderid = w.workorderid group by w.workorderid
