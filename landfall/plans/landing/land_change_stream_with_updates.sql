WITH stored AS (
    SELECT 'orders' AS tbl_name, id, createtime, updatetime FROM ods_orders
    UNION ALL SELECT 'goods', id, createtime, updatetime FROM ods_goods
    UNION ALL SELECT 'members', id, createtime, updatetime FROM ods_members
), winners AS (
    SELECT tbl_name, id, row_json ->> 'createtime' AS createtime, updatetime, msg_partition, msg_offset
    FROM change_rows
    WHERE is_keyed AND change_type <> 'DELETE'
      AND db_name = 'shop' AND tbl_name IN ('orders', 'goods', 'members')
    QUALIFY row_number() OVER (
        PARTITION BY tbl_name, id ORDER BY updatetime DESC NULLS LAST, arrival_order DESC
    ) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM stored ANTI JOIN winners USING (tbl_name, id)
