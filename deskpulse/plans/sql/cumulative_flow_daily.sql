-- Each ticket's status holds from a day's last change to the next such day; the days in between are counted.
with c as (
  select h.workorderid, (h.operationtime // 1000 + {offset}) // 86400 as day, h.operationtime, h.historyid, d.current_value as status
  from workorderhistorydiff d join workorderhistory h using (historyid) join workorder w on w.workorderid = h.workorderid
  where d.columnname = 'STATUSID'
), born as (select workorderid, (createdtime // 1000 + {offset}) // 86400 as day from workorder),
ends as (select min(day) as a, max(day) as b from (select day from c union all select day from born) x),
daily as (
  select workorderid, day, status from c
  qualify row_number() over (partition by workorderid, day order by operationtime desc, historyid desc, status desc nulls last) = 1
), known as (
  select * from daily
  union all
  select workorderid, day, '1' from born
  where not exists (select 1 from daily where daily.workorderid = born.workorderid and daily.day <= born.day)
), spans as (
  select status, day, coalesce(lead(day) over (partition by workorderid order by day) - 1, (select b from ends)) as until from known
)
select date '1970-01-01' + cast(x.day as integer) as day, status, count(*) as tickets
from (select status, unnest(generate_series(day, until)) as day from spans) x group by all
