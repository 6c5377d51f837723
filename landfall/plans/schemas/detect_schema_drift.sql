WITH inserts AS (
    SELECT db_name, tbl_name, msg_time, list_distinct(json_keys(row_json)) AS names
    FROM change_rows
    WHERE is_named AND change_type = 'INSERT'
), drifts AS (
    SELECT db_name, tbl_name, col_name AS field_name, msg_time,
           if((db_name, tbl_name) IN (SELECT (db_name, tbl_name) FROM source_columns), 'added', 'unknown_table') AS drift
    FROM (SELECT *, unnest(names) AS col_name FROM inserts)
    ANTI JOIN source_columns USING (db_name, tbl_name, col_name)
    UNION ALL
    SELECT db_name, tbl_name, col_name, msg_time, 'missing'
    FROM inserts JOIN source_columns USING (db_name, tbl_name)
    WHERE NOT list_contains(names, col_name)
)
SELECT db_name, tbl_name, field_name, drift,
       count(*) AS row_count, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM drifts
GROUP BY ALL
