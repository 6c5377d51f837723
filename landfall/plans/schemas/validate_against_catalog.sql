WITH cells AS (
    SELECT *, row_json ->> col_name AS v, json_exists(row_json, col_name) AS is_present
    FROM change_rows JOIN source_columns USING (db_name, tbl_name)
    WHERE is_named AND change_type IN ('INSERT', 'UPDATE')
)
SELECT DISTINCT topic, msg_partition, msg_offset, row_pos, col_name,
       CASE WHEN is_required AND v IS NULL AND (is_present OR change_type = 'INSERT') THEN 'required'
            WHEN length(v) > max_length THEN 'length'
            WHEN v IS NOT NULL AND NOT CASE col_type
                WHEN 'bigint' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL
                WHEN 'int' THEN regexp_full_match(v, '-?[0-9]+') AND try_cast(v AS INT) IS NOT NULL
                WHEN 'decimal' THEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                WHEN 'datetime' THEN length(v) = 19 AND try_cast(v AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM v
                ELSE true END THEN 'type' END AS violation,
       v AS field_value
FROM cells
WHERE violation IS NOT NULL
