-- Latest status change per ticket.
with c as (
  select distinct h.workorderid, h.historyid, h.operationtime, d.current_value
  from workorderhistorydiff d join workorderhistory h on h.historyid = d.historyid
  where d.columnname = 'STATUSID'
), r as (
  select *, row_number() over (partition by workorderid
                               order by operationtime desc, historyid desc, current_value desc nulls last) as rn
  from c
)
select workorderid, current_value as status, operationtime as changed_ms from r where rn = 1
