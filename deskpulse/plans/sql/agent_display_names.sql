-- Team agents' display names.
select userid as agent_id, lastname || ' ' || firstname as agent_name from sduser where userid in ({agents})
