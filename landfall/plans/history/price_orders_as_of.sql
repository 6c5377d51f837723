WITH new_orders AS (
    SELECT DISTINCT id AS order_id, row_json ->> 'goods_id' AS goods_id, es
    FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'orders' AND change_type = 'INSERT' AND es IS NOT NULL
), goods AS (
    SELECT * FROM change_rows WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'goods'
)
SELECT order_id, goods_id, epoch_ms(o.es) AS ordered_at,
       CASE WHEN change_type <> 'DELETE' THEN row_json ->> 'price' END AS price,
       CASE WHEN change_type <> 'DELETE' THEN epoch_ms(g.es) END AS priced_at
FROM new_orders o LEFT JOIN goods g ON g.id = o.goods_id AND g.es <= o.es
QUALIFY row_number() OVER (PARTITION BY order_id, goods_id, o.es ORDER BY commit_order DESC) = 1
