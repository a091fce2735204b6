-- Rounded story points of every task; zero or missing counts one.
select taskid, case when coalesce(round_even(addtional_cost, 0), 0) = 0 then 1
                    else round_even(addtional_cost, 0)::bigint end as points
from taskdetails
