-- Operations per user and local clock hour.
with h as (select distinct historyid, operationownerid, operationtime from workorderhistory)
select operationownerid,
       timestamp '1970-01-01 00:00:00' + to_seconds(((operationtime // 1000 + {offset}) // 3600) * 3600) as window_start,
       count(*) as operations
from h group by 1, 2
