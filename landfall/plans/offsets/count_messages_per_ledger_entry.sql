WITH records AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, object_count FROM envelopes
), covered AS (
    SELECT entry_id, object_count
    FROM (SELECT * FROM ledger_offsets WHERE side = 'end') e
    LEFT JOIN (SELECT * FROM ledger_offsets WHERE side = 'start') s USING (entry_id, topic, msg_partition)
    JOIN records USING (topic, msg_partition)
    WHERE msg_offset < e.next_offset AND (s.next_offset IS NULL OR msg_offset >= s.next_offset)
)
SELECT entry_id, job_name, count(object_count) AS message_count,
       coalesce(sum(object_count), 0)::BIGINT AS row_count
FROM offset_ledger LEFT JOIN covered USING (entry_id)
GROUP BY ALL
