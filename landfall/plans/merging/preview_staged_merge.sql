WITH winners AS (
    SELECT * FROM waiting_lines
    WHERE stage_key = 'shop-goods-UPDATE' AND row_json IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatetime DESC NULLS LAST, batch_no DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT *, 'kept' AS outcome FROM ods_goods ANTI JOIN winners USING (id)
UNION ALL
SELECT id, row_json ->> 'name', row_json ->> 'category', row_json ->> 'price', row_json ->> 'stock',
       row_json ->> 'descr', row_json ->> 'createtime', updatetime,
       CASE WHEN id IN (SELECT id FROM ods_goods) THEN 'replaced' ELSE 'inserted' END
FROM winners
