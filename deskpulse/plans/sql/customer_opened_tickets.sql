-- Tickets opened by someone outside the team.
select workorderid, createdbyid, createdtime from workorder
where createdbyid is not null and createdbyid not in ({agents})
