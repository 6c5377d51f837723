SELECT topic, msg_partition, msg_offset, row_pos, stage_key, id,
       len(list_distinct(json_keys(row_json)))::INT AS field_count, row_json::VARCHAR AS row_json
FROM change_rows
