SELECT o.id, o.row_json ->> 'member_id' AS member_id, o.row_json ->> 'goods_id' AS goods_id,
       o.row_json ->> 'amount' AS amount, m.city, m.tier, g.name AS goods_name, g.category
FROM change_rows o
LEFT JOIN member_export m ON m.id::VARCHAR = (o.row_json ->> 'member_id')
LEFT JOIN goods_export g ON g.id::VARCHAR = (o.row_json ->> 'goods_id')
WHERE db_name = 'shop' AND tbl_name = 'orders' AND change_type = 'INSERT'
