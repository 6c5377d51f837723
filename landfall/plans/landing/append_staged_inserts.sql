SELECT * FROM ods_orders
UNION ALL
SELECT id, row_json ->> 'member_id', row_json ->> 'goods_id', row_json ->> 'quantity',
       row_json ->> 'amount', row_json ->> 'order_state', row_json ->> 'remark',
       row_json ->> 'createtime', updatetime
FROM waiting_lines
WHERE stage_key = 'shop-orders-INSERT' AND row_json IS NOT NULL
