WITH winners AS (
    SELECT * FROM waiting_lines
    WHERE stage_key = 'shop-orders-UPDATE' AND row_json IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatetime DESC NULLS LAST, batch_no DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT * FROM ods_orders ANTI JOIN winners USING (id)
UNION ALL
SELECT id, row_json ->> 'member_id', row_json ->> 'goods_id', row_json ->> 'quantity',
       row_json ->> 'amount', row_json ->> 'order_state', row_json ->> 'remark',
       row_json ->> 'createtime', updatetime
FROM winners
