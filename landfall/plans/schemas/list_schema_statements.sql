SELECT topic, msg_partition, msg_offset, db_name, tbl_name, change_type,
       doc ->> 'sql' AS sql_text, epoch_ms(es) AS committed_at,
       count(DISTINCT (topic, msg_partition, msg_offset)) OVER (PARTITION BY msg_value) AS record_count
FROM envelopes
WHERE (doc -> 'isDdl')::VARCHAR = 'true'
QUALIFY row_number() OVER (PARTITION BY msg_value ORDER BY msg_time, topic, msg_partition, msg_offset) = 1
