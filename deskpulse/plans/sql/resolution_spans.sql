-- Clock start and end of every resolved ticket's resolution span.
with e as (
  select h.workorderid, min(h.operationtime) as first_entry_ms
  from workorderhistory h join workorderhistorydiff d on d.historyid = h.historyid
  where d.columnname = 'QUEUEID' and d.current_value in ({queue_texts}) group by 1
)
select w.workorderid, e.first_entry_ms,
       case when e.first_entry_ms is not null and w.resolvedtime // 1000 > e.first_entry_ms // 1000
            then e.first_entry_ms // 1000 + {offset} else w.createdtime // 1000 + {offset} end as start_second,
       w.resolvedtime // 1000 + {offset} as end_second
from workorder w left join e on e.workorderid = w.workorderid
where w.resolvedtime is not null and w.resolvedtime <> 0
