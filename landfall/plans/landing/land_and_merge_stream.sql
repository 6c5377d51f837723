WITH stored AS (
    SELECT 'ods_shop.orders' AS destination, id, updatetime AS row_version, to_json(t) AS row_json FROM ods_orders t
    UNION ALL SELECT 'ods_shop.goods', id, updatetime, to_json(t) FROM ods_goods t
    UNION ALL SELECT 'ods_shop.members', id, updatetime, to_json(t) FROM ods_members t
), routed AS (
    SELECT *, [db_name, tbl_name] = ['shop_perks', 'coupons'] AS is_coupon,
           is_coupon OR db_name = 'shop' AND tbl_name IN ('orders', 'goods') AS is_merged,
           is_merged AND change_type IN ('INSERT', 'UPDATE') AND id IS NOT NULL AS competes,
           NOT is_merged AND change_type = 'INSERT' AND 'none' NOT IN (db_name, tbl_name) AS appends,
           if(competes OR appends, 'ods_' || db_name || '.' || tbl_name, 'error') AS destination,
           if(is_coupon, row_json ->> 'utime', updatetime) AS row_version
    FROM change_rows
), winners AS (
    SELECT destination, id, row_version, row_json FROM routed WHERE competes
    QUALIFY row_number() OVER (
        PARTITION BY destination, id ORDER BY row_version DESC NULLS LAST, arrival_order DESC
    ) = 1
)
SELECT destination, id, row_version,
       json_merge_patch('{}', to_json(row_json::MAP(VARCHAR, VARCHAR)))::VARCHAR AS row_json
FROM (
    SELECT * FROM winners
    UNION ALL SELECT * FROM stored ANTI JOIN winners USING (destination, id)
    UNION ALL SELECT destination, id, row_version, row_json FROM routed WHERE NOT competes
)
