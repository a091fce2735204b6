-- Linked-request families: connected components of the link graph.
with recursive e as (
  select s.workorderid as a, s.linkedworkorderid as b from workorderstates s
  where s.linkedworkorderid is not null and s.linkedworkorderid <> s.workorderid
    and s.workorderid in (select workorderid from workorder)
    and s.linkedworkorderid in (select workorderid from workorder)
), u as (select a, b from e union select b, a from e),
reach(node, other) as (
  select a, b from u
  union
  select r.node, u.b from reach r join u on u.a = r.other
), g as (
  select node, least(node, min(other)) as group_id from reach group by node
)
select node as workorderid, group_id, count(*) over (partition by group_id) as group_size from g
