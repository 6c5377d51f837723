WITH updates AS (
    SELECT * FROM change_rows WHERE change_type = 'UPDATE'
), olds AS (
    SELECT topic, msg_partition, msg_offset, row_pos, db_name, tbl_name, updates.id,
           f.key AS field_name, f.value ->> '$' AS old_value
    FROM updates, json_each(old_json) f
), news AS (
    SELECT topic, msg_partition, msg_offset, row_pos, f.key AS field_name, f.value ->> '$' AS new_value
    FROM updates, json_each(row_json) f
)
SELECT DISTINCT *
FROM olds LEFT JOIN news USING (topic, msg_partition, msg_offset, row_pos, field_name)
WHERE old_value IS DISTINCT FROM new_value
