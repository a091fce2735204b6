-- Per team agent: operations counted and cut by the agent's last counted UTC date.
with h as (select distinct historyid, operationownerid, operationtime from workorderhistory
           where operationownerid in ({agents}))
select operationownerid as agent_id,
       count(*) filter (where {cutoff:operationownerid,operationtime}) as counted,
       count(*) filter (where not {cutoff:operationownerid,operationtime}) as cut
from h group by 1
