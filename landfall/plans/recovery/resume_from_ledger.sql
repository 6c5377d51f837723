SELECT topic, msg_partition, msg_offset, row_pos, stage_key, id
FROM change_rows LEFT JOIN resume_offsets USING (topic, msg_partition)
WHERE next_offset IS NULL OR msg_offset >= next_offset
