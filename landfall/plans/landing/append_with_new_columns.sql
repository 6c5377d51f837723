WITH all_rows AS (
    SELECT to_json(ods_orders) AS row_json FROM ods_orders
    UNION ALL
    SELECT row_json FROM change_rows WHERE db_name = 'shop' AND tbl_name = 'orders' AND change_type = 'INSERT'
), cells AS (
    SELECT f.key AS col_name, f.value ->> '$' AS value, false AS is_stored FROM all_rows, json_each(row_json) f
    UNION ALL
    SELECT column_name, NULL, true FROM (DESCRIBE ods_orders)
)
SELECT col_name, NOT bool_or(is_stored) AS is_new, (SELECT count(*) FROM all_rows) AS row_count,
       count(value) AS filled_count, count(DISTINCT value) AS distinct_count
FROM cells
GROUP BY col_name
