WITH typed AS (
    SELECT CASE WHEN regexp_full_match(id, '-?[0-9]+') THEN try_cast(id AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(member_id, '-?[0-9]+') THEN try_cast(member_id AS BIGINT) END AS member_id,
           CASE WHEN regexp_full_match(goods_id, '-?[0-9]+') THEN try_cast(goods_id AS BIGINT) END AS goods_id,
           CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN try_cast(quantity AS INT) END AS quantity,
           CASE WHEN regexp_full_match(amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN try_cast(amount AS DECIMAL(12, 2)) END AS amount,
           order_state, remark,
           CASE WHEN length(createtime) = 19 AND try_cast(createtime AS TIMESTAMP)::VARCHAR = createtime
                THEN try_cast(createtime AS TIMESTAMP) END AS createtime,
           CASE WHEN length(updatetime) = 19 AND try_cast(updatetime AS TIMESTAMP)::VARCHAR = updatetime
                THEN try_cast(updatetime AS TIMESTAMP) END AS updatetime,
           ods_orders AS original
    FROM ods_orders
)
SELECT * EXCLUDE (original),
       concat_ws(
           ',',
           CASE WHEN id IS NULL AND original.id IS NOT NULL THEN 'id' END,
           CASE WHEN member_id IS NULL AND original.member_id IS NOT NULL THEN 'member_id' END,
           CASE WHEN goods_id IS NULL AND original.goods_id IS NOT NULL THEN 'goods_id' END,
           CASE WHEN quantity IS NULL AND original.quantity IS NOT NULL THEN 'quantity' END,
           CASE WHEN amount IS NULL AND original.amount IS NOT NULL THEN 'amount' END,
           CASE WHEN createtime IS NULL AND original.createtime IS NOT NULL THEN 'createtime' END,
           CASE WHEN updatetime IS NULL AND original.updatetime IS NOT NULL THEN 'updatetime' END
       ) AS bad_columns
FROM typed
