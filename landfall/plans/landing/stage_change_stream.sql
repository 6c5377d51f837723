SELECT stage_key, id, updatetime, row_json::VARCHAR AS row_json FROM change_rows
