-- Each history operation by a team agent, once.
select distinct historyid, workorderid, operation, operationownerid, operationtime
from workorderhistory where operationownerid in ({agents})
