WITH cells AS (
    SELECT 'ods_orders' AS tbl_name, * FROM ods_orders UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ods_goods', * FROM ods_goods UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(*)))
    UNION ALL SELECT 'ods_members', * FROM ods_members UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(*)))
), names AS (
    SELECT 'ods_orders' AS tbl_name, column_name AS col_name FROM (DESCRIBE ods_orders)
    UNION ALL SELECT 'ods_goods', column_name FROM (DESCRIBE ods_goods)
    UNION ALL SELECT 'ods_members', column_name FROM (DESCRIBE ods_members)
)
SELECT tbl_name, col_name, count(cells.col_name) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length, min(value) AS min_value, max(value) AS max_value
FROM names LEFT JOIN cells USING (tbl_name, col_name)
GROUP BY tbl_name, col_name
