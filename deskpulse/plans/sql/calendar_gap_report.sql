-- Runs of dates missing between the first and last observed calendar day.
with d as (select distinct date '1970-01-01' + cast(createdtime // 86400000 as integer) as day from workorder),
n as (select day, lead(day) over (order by day) as nxt from d)
select day + 1 as gap_start, nxt - 1 as gap_end, (nxt - day - 1)::integer as days from n where nxt - day > 1
