WITH candidates AS (
    SELECT id, stage_key[13:] AS origin, updatetime, batch_no, file_name, line_no
    FROM waiting_lines
    WHERE stage_key IN ('shop-orders-INSERT', 'shop-orders-UPDATE', 'shop-orders-DELETE')
    UNION ALL BY NAME
    SELECT id, 'stored' AS origin, updatetime FROM ods_orders
)
SELECT id, origin, updatetime, file_name, line_no
FROM candidates
WHERE id IS NOT NULL
QUALIFY origin <> 'DELETE' AND row_number() OVER (
    PARTITION BY id
    ORDER BY updatetime DESC NULLS LAST, list_position(['DELETE', 'UPDATE', 'INSERT', 'stored'], origin),
             batch_no DESC, file_name DESC, line_no DESC
) = 1
