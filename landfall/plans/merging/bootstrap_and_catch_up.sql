WITH winners AS (
    SELECT * FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'goods'
      AND epoch_ms(es) >= (SELECT min(exported_at) FROM goods_export)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_order DESC) = 1
)
SELECT id::VARCHAR AS id, name, price::VARCHAR AS price, stock::VARCHAR AS stock,
       strftime(updatetime, '%Y-%m-%d %H:%M:%S') AS updatetime, 'export' AS origin
FROM goods_export
WHERE id::VARCHAR NOT IN (SELECT id FROM winners)
UNION ALL
SELECT id, row_json ->> 'name', row_json ->> 'price', row_json ->> 'stock', updatetime, 'feed'
FROM winners
WHERE change_type <> 'DELETE'
