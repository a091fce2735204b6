-- Tickets open at the end of each local day of 2023 and 2024.
with t as (
  select date '1970-01-01' + cast((createdtime // 1000 + {offset}) // 86400 as integer) as c,
         case when resolvedtime is not null and resolvedtime <> 0
              then date '1970-01-01' + cast((resolvedtime // 1000 + {offset}) // 86400 as integer) end as r
  from workorder
), days as (select cast(unnest(generate_series(date '2023-01-01', date '2024-12-31', interval 1 day)) as date) as day)
select d.day, count(t.c) as open
from days d left join t on t.c <= d.day and (t.r is null or greatest(t.r, t.c) > d.day)
group by d.day
