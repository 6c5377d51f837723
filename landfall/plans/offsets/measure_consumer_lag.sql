SELECT topic, msg_partition, next_offset, max(msg_offset) + 1 AS log_end,
       count(DISTINCT msg_offset) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS pending_count,
       min(msg_time) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_pending
FROM change_messages LEFT JOIN resume_offsets USING (topic, msg_partition)
GROUP BY ALL
