-- Per ticket: activity counts, actors and first/last operation time.
with h as (select distinct historyid, workorderid, operationownerid, operationtime from workorderhistory)
select w.workorderid, count(h.historyid) as operations, count(distinct h.operationownerid) as actors,
       count(distinct h.operationownerid) filter (where h.operationownerid in ({agents})) as team_actors,
       min(h.operationtime) as first_ms, max(h.operationtime) as last_ms,
       count(h.historyid) filter (where h.operationtime < w.createdtime) as early
from workorder w left join h on h.workorderid = w.workorderid group by w.workorderid
