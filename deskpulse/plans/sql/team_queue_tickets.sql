-- Tickets whose current queue is a team queue.
select workorderid, queueid from workorder_queue where queueid in ({queues})
