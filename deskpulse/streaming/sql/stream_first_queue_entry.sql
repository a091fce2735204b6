-- Final queue-entry table of the operation and change streams.
with e as (
  select distinct h.historyid, h.workorderid, h.operationtime
  from workorderhistory h join workorderhistorydiff d on d.historyid = h.historyid
  where d.columnname = 'QUEUEID' and d.current_value in ({queue_texts})
)
select workorderid, min(operationtime) as first_entry_ms, count(*) as entries from e group by 1
