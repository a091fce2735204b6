-- Team agents' work sessions split by more than 30 minutes of inactivity.
with h as (select distinct historyid, operationownerid as agent_id, operationtime from workorderhistory
           where operationownerid in ({agents})),
g as (select *, case when lag(operationtime) over w is null or operationtime - lag(operationtime) over w > 1800000
                     then 1 else 0 end as new
      from h window w as (partition by agent_id order by operationtime, historyid)),
s as (select *, sum(new) over (partition by agent_id order by operationtime, historyid rows unbounded preceding) as sess from g)
select agent_id, min(operationtime) as start_ms, max(operationtime) as end_ms, count(*) as operations
from s group by agent_id, sess
