-- Operations that moved a ticket into a team queue.
select h.historyid, any_value(h.workorderid) as workorderid, any_value(h.operationtime) as operationtime,
       min(d.current_value) as queue
from (select distinct historyid, workorderid, operationtime from workorderhistory) h
join workorderhistorydiff d on d.historyid = h.historyid
where d.columnname = 'QUEUEID' and d.current_value in ({queue_texts})
group by h.historyid
