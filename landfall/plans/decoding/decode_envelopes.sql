SELECT topic, msg_partition, msg_offset, doc IS NOT NULL AS well_formed,
       db_name, tbl_name, change_type, stage_key, len(elements)::INT AS element_count
FROM envelopes
