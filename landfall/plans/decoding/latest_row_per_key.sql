SELECT db_name, tbl_name, id, updatetime, topic, msg_partition, msg_offset, row_pos,
       row_json::VARCHAR AS row_json
FROM change_rows
WHERE change_type = 'UPDATE'
QUALIFY row_number() OVER (
    PARTITION BY db_name, tbl_name, id ORDER BY updatetime DESC NULLS LAST, arrival_order DESC
) = 1
