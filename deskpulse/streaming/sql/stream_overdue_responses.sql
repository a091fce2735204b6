-- Customer tickets answered later than their priority's target, or waiting beyond it at the latest operation.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}, waiting as (
  select w.workorderid, now_s, coalesce(case when e.first_entry_ms // 1000 + {offset} < now_s then e.first_entry_ms end,
                                        w.createdtime) // 1000 + {offset} as start_s
  from workorder w cross join (select max(operationtime) // 1000 + {offset} as now_s from workorderhistory)
  left join entry e on e.workorderid = w.workorderid
  where coalesce(w.resolvedtime, 0) = 0 and w.createdbyid not in ({agents})
    and w.workorderid not in (select workorderid from touch) and w.workorderid in (select workorderid from workorder_queue)
    and w.workorderid in (select workorderid from workorderstates join categorydefinition using (categoryid)
                          where categoryid not in ({excluded}))
), timed as (
  select workorderid, agent_id, s_s as start_s, secs from fd
  union all
  select workorderid, null, start_s, sum(least(greatest(now_s, o), c) - least(greatest(start_s, o), c))
  from waiting join cal on day between start_s // 86400 and now_s // 86400 group by all
)
select workorderid, priorityid, agent_id, start_s as start_second, (secs - responseseconds)::bigint as overdue_seconds
from timed join workorderstates using (workorderid) join sladefinition using (priorityid) where secs > responseseconds
