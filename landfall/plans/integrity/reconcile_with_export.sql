WITH exported AS (
    SELECT COLUMNS(* EXCLUDE (createtime, updatetime, exported_at))::VARCHAR,
           strftime(createtime, '%Y-%m-%d %H:%M:%S') AS createtime,
           strftime(updatetime, '%Y-%m-%d %H:%M:%S') AS updatetime
    FROM order_export
), compared AS (
    SELECT coalesce(s.id, e.id) AS id, count(s.is_stored) AS stored_rows, count(e.id) > 0 AS is_exported,
           concat_ws(
               ',',
               CASE WHEN bool_or(s.member_id IS DISTINCT FROM e.member_id) THEN 'member_id' END,
               CASE WHEN bool_or(s.goods_id IS DISTINCT FROM e.goods_id) THEN 'goods_id' END,
               CASE WHEN bool_or(s.quantity IS DISTINCT FROM e.quantity) THEN 'quantity' END,
               CASE WHEN bool_or(s.amount IS DISTINCT FROM e.amount) THEN 'amount' END,
               CASE WHEN bool_or(s.order_state IS DISTINCT FROM e.order_state) THEN 'order_state' END,
               CASE WHEN bool_or(s.remark IS DISTINCT FROM e.remark) THEN 'remark' END,
               CASE WHEN bool_or(s.createtime IS DISTINCT FROM e.createtime) THEN 'createtime' END,
               CASE WHEN bool_or(s.updatetime IS DISTINCT FROM e.updatetime) THEN 'updatetime' END
           ) AS differing
    FROM (SELECT *, true AS is_stored FROM ods_orders) s FULL JOIN exported e ON s.id = e.id
    GROUP BY 1
)
SELECT id,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN NOT is_exported THEN 'extra'
            WHEN differing <> '' THEN 'different' WHEN stored_rows > 1 THEN 'repeated' END AS finding,
       stored_rows, CASE WHEN stored_rows > 0 AND is_exported THEN differing END AS differing_columns
FROM compared
WHERE finding IS NOT NULL
