WITH days AS (
    SELECT unnest(generate_series(min(msg_time)::DATE, max(msg_time)::DATE, INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM change_messages
), winners AS (
    SELECT *
    FROM days JOIN change_rows ON msg_time::DATE <= snapshot_date
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'goods'
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY commit_order DESC) = 1
), stored AS (
    SELECT unnest((SELECT list(snapshot_date) FROM days)) AS snapshot_date, id, price, stock, updatetime
    FROM ods_goods
)
SELECT * FROM stored ANTI JOIN winners USING (snapshot_date, id)
UNION ALL
SELECT snapshot_date, id, row_json ->> 'price', row_json ->> 'stock', updatetime
FROM winners
WHERE change_type <> 'DELETE'
