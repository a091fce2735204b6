-- First responses measured against their priority's target, and those beyond it, per agent and month.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}
select fd.agent_id, strftime(date '1970-01-01' + cast(fd.s_s // 86400 as integer), '%Y-%m') as month,
       count(*) as tickets, count(*) filter (fd.secs > sla.responseseconds) as breaches
from fd join workorderstates s using (workorderid) join sladefinition sla using (priorityid)
where sla.responseseconds is not null group by all
