WITH versions AS (
    SELECT DISTINCT batch_no FROM staged_lines
), winners AS (
    SELECT v.batch_no, id, row_json ->> 'price' AS price, row_json ->> 'stock' AS stock, updatetime
    FROM versions v JOIN waiting_lines u ON u.batch_no <= v.batch_no
    WHERE stage_key = 'shop-goods-UPDATE' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY v.batch_no, id
        ORDER BY u.batch_no DESC, updatetime DESC NULLS LAST, file_name DESC, line_no DESC
    ) = 1
), stored AS (
    SELECT unnest((SELECT list(batch_no) FROM versions)) AS batch_no, id, price, stock, updatetime
    FROM ods_goods
)
SELECT * FROM winners
UNION ALL
SELECT * FROM stored ANTI JOIN winners USING (batch_no, id)
