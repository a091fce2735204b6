-- Creation and resolution as local wall-clock values.
select workorderid,
       timestamp '1970-01-01 00:00:00' + to_seconds(createdtime // 1000 + {offset}) as created_local,
       date '1970-01-01' + cast((createdtime // 1000 + {offset}) // 86400 as integer) as created_date,
       ((createdtime // 1000 + {offset}) % 86400)::integer as created_second,
       case when resolvedtime is not null and resolvedtime <> 0
            then timestamp '1970-01-01 00:00:00' + to_seconds(resolvedtime // 1000 + {offset}) end as resolved_local
from workorder
