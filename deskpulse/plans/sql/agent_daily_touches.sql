-- Per team agent and local day: distinct operations and tickets.
with h as (select distinct historyid, workorderid, operationownerid, operationtime from workorderhistory
           where operationownerid in ({agents}))
select operationownerid as agent_id,
       date '1970-01-01' + cast((operationtime // 1000 + {offset}) // 86400 as integer) as day,
       count(*) as operations, count(distinct workorderid) as tickets
from h group by 1, 2
