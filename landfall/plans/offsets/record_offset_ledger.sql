SELECT topic, msg_partition, max(msg_offset) + 1 AS start_next, max(msg_offset) + 1 AS end_next, 9 AS status
FROM change_messages
GROUP BY topic, msg_partition
