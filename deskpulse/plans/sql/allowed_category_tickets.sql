-- Tickets whose category is defined and not excluded.
select s.workorderid, s.categoryid from workorderstates s
where s.categoryid in (select categoryid from categorydefinition) and s.categoryid not in ({excluded})
