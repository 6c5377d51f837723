SELECT 'member_id' AS ref_column, member_id AS missing_id, count(*) AS row_count, count(DISTINCT id) AS order_count
FROM ods_orders o ANTI JOIN ods_members m ON m.id = o.member_id
WHERE member_id IS NOT NULL
GROUP BY member_id
UNION ALL
SELECT 'goods_id', goods_id, count(*), count(DISTINCT id)
FROM ods_orders o ANTI JOIN ods_goods g ON g.id = o.goods_id
WHERE goods_id IS NOT NULL
GROUP BY goods_id
