-- First counted touch per ticket by a team agent other than its creator.
with t as (
  select h.workorderid, h.operationownerid, h.operationtime,
         row_number() over (partition by h.workorderid order by h.operationtime, h.operationownerid) as rn
  from workorderhistory h join workorder w on w.workorderid = h.workorderid
  where h.operationownerid in ({agents}) and h.operationownerid <> w.createdbyid
    and h.operationownerid in (select userid from sduser)
    and {cutoff:h.operationownerid,h.operationtime}
)
select workorderid, operationownerid as agent_id, operationtime as touch_ms from t where rn = 1
