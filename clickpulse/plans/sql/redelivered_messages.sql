-- Messages landed two or more times at the same partition and offset.
SELECT partition_id, msg_offset, count(*) AS copies
FROM event_messages
GROUP BY partition_id, msg_offset
HAVING count(*) >= 2
