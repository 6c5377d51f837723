WITH firsts AS (
    SELECT *, CASE WHEN change_type = 'UPDATE' THEN old_json END AS overlay
    FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'goods'
      AND epoch_ms(es) >= (SELECT min(exported_at) FROM goods_export) - INTERVAL 48 HOUR
      AND epoch_ms(es) < (SELECT min(exported_at) FROM goods_export)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_order) = 1
)
SELECT id::VARCHAR AS id, name, price::VARCHAR AS price, stock::VARCHAR AS stock, NULL::VARCHAR AS undone
FROM goods_export
WHERE id::VARCHAR NOT IN (SELECT id FROM firsts)
UNION ALL
SELECT id,
       if(json_exists(overlay, 'name'), overlay, row_json) ->> 'name',
       if(json_exists(overlay, 'price'), overlay, row_json) ->> 'price',
       if(json_exists(overlay, 'stock'), overlay, row_json) ->> 'stock',
       change_type
FROM firsts
WHERE change_type <> 'INSERT'
