-- Landed history: each operation once.
select distinct historyid, workorderid, operation, operationownerid, operationtime, description from workorderhistory
