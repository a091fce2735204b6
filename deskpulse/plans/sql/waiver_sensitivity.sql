-- Department waived mean for waiver percentages 0 to 10.
with {include:calendar}, {include:queue_entry}, {include:resolution_detail},
p as (select unnest(range(0, 11)) as pct),
v as (
  select p.pct, sum(case when rw.r <= round_even(rw.n * p.pct / 100.0, 0) then 0 else rw.secs end) as s, count(rw.secs) as c
  from p left join rw on true group by p.pct
)
select pct::integer as pct, case when c > 0 then (sign(s) * (abs(s) // c))::bigint end as waived_mean from v
