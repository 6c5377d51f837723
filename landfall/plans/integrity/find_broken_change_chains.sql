WITH changes AS (
    SELECT *, old_json ->> 'updatetime' AS overwritten
    FROM change_rows
    WHERE is_keyed AND es IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY value_no, row_pos ORDER BY commit_order) = 1
), linked AS (
    SELECT *, lag(change_type) OVER walk AS type_before, lag(updatetime) OVER walk AS updatetime_before
    FROM changes
    WINDOW walk AS (PARTITION BY db_name, tbl_name, id ORDER BY commit_order)
)
SELECT topic, msg_partition, msg_offset, row_pos, db_name, tbl_name, id,
       CASE WHEN change_type = 'INSERT' AND type_before <> 'DELETE' THEN 'double_insert'
            WHEN change_type <> 'INSERT' AND type_before = 'DELETE' THEN 'after_delete'
            WHEN change_type = 'UPDATE' AND overwritten IS NOT NULL
                 AND overwritten IS DISTINCT FROM updatetime_before THEN 'lost_update' END AS finding
FROM linked
WHERE type_before IS NOT NULL AND finding IS NOT NULL
