-- Observed calendar days with off-day flag and opening hours.
with d as (select distinct date '1970-01-01' + cast(createdtime // 86400000 as integer) as day from workorder),
f as (select day, dayofweek(day) in (0, 6) or day in (select holidaydate from holidaydefinition) as is_off from d)
select day, is_off,
       (case when is_off then {off_open} else {work_open} end)::integer as open_second,
       (case when is_off then {off_close} else {work_close} end)::integer as close_second,
       (case when is_off then {off_close} - {off_open} else {work_close} - {work_open} end)::integer as work_seconds
from f
