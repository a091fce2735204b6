-- Tickets resolved on a local date inside the period.
select workorderid, date '1970-01-01' + cast((resolvedtime // 1000 + {offset}) // 86400 as integer) as resolved_date
from workorder
where resolvedtime is not null and resolvedtime <> 0
  and date '1970-01-01' + cast((resolvedtime // 1000 + {offset}) // 86400 as integer)
      between date '{period_start}' and date '{period_end}'
