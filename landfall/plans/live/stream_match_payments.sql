WITH inserts AS (
    SELECT * FROM change_rows WHERE is_keyed AND db_name = 'shop' AND change_type = 'INSERT' AND es IS NOT NULL
), new_orders AS (
    SELECT DISTINCT id AS order_id, epoch_ms(es) AS ordered_at FROM inserts WHERE tbl_name = 'orders'
), payments AS (
    SELECT DISTINCT id AS payment_id, row_json ->> 'order_id' AS paid_order, epoch_ms(es) AS paid_at
    FROM inserts
    WHERE tbl_name = 'payments'
)
SELECT order_id, ordered_at, payment_id, paid_at
FROM new_orders
LEFT JOIN payments ON paid_order = order_id AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 60 MINUTE
