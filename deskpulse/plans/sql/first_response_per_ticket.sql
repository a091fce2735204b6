-- Working time to the first team touch for every customer ticket, any date.
with {include:calendar}, {include:queue_entry}, {include:first_response_detail}
select workorderid, agent_id, s_s as start_second, e_s as end_second, secs as work_seconds from fd
