-- Default 26th-to-25th period of each local creation date.
with d as (select distinct date '1970-01-01' + cast((createdtime // 1000 + {offset}) // 86400 as integer) as as_of from workorder)
select as_of,
       cast(date_trunc('month', as_of) - interval 1 month + interval 25 day as date) as period_start,
       cast(date_trunc('month', as_of) + interval 24 day as date) as period_end
from d
