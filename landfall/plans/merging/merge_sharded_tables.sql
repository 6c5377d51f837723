WITH live AS (
    SELECT *, regexp_extract(tbl_name, '(?s)^(.+)_([0-9]+)$', 1) AS logical_table,
           regexp_extract(tbl_name, '(?s)^(.+)_([0-9]+)$', 2) AS shard
    FROM change_rows
    WHERE is_keyed AND shard <> ''
    QUALIFY change_type <> 'DELETE'
        AND row_number() OVER (PARTITION BY db_name, tbl_name, id ORDER BY commit_order DESC) = 1
)
SELECT db_name, logical_table, shard, id, updatetime,
       count(*) OVER (PARTITION BY db_name, logical_table, id) AS shard_count, row_json::VARCHAR AS row_json
FROM live
