SELECT *, count(*) OVER (PARTITION BY id) AS copies
FROM ods_orders
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY updatetime DESC NULLS LAST, member_id DESC NULLS LAST, goods_id DESC NULLS LAST,
             quantity DESC NULLS LAST, amount DESC NULLS LAST, order_state DESC NULLS LAST,
             remark DESC NULLS LAST, createtime DESC NULLS LAST
) = 1
UNION ALL
SELECT *, 1 FROM ods_orders WHERE id IS NULL
