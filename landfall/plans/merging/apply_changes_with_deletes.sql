WITH winners AS (
    SELECT * FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'orders'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_order DESC) = 1
)
SELECT * FROM ods_orders ANTI JOIN winners USING (id)
UNION ALL
SELECT id, row_json ->> 'member_id', row_json ->> 'goods_id', row_json ->> 'quantity',
       row_json ->> 'amount', row_json ->> 'order_state', row_json ->> 'remark',
       row_json ->> 'createtime', updatetime
FROM winners
WHERE change_type <> 'DELETE'
