SELECT DISTINCT ON (topic, value_no, row_pos) topic, stage_key, ts AS sent_ms, row_pos, id, updatetime
FROM change_rows
