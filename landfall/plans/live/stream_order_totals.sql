WITH lasts AS (
    SELECT *, row_json ->> 'amount' AS amount
    FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'orders'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_order DESC) = 1
)
SELECT left(row_json ->> 'createtime', 10) AS order_day, row_json ->> 'order_state' AS order_state,
       count(*) AS order_count,
       sum(if(regexp_full_match(amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?'), amount, '0')::DECIMAL(12, 2))::DECIMAL(28, 2)
           AS amount_sum
FROM lasts
WHERE change_type <> 'DELETE'
GROUP BY ALL
