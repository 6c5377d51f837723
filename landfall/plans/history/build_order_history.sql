WITH changes AS (
    SELECT id, commit_order, epoch_ms(es) AS committed_at, change_type = 'DELETE' AS deletes,
           row_json ->> 'order_state' AS order_state, row_json ->> 'quantity' AS quantity,
           row_json ->> 'amount' AS amount
    FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'orders' AND es IS NOT NULL
), turns AS (
    SELECT * FROM changes
    WINDOW walk AS (PARTITION BY id ORDER BY commit_order)
    QUALIFY deletes OR lag(deletes, 1, true) OVER walk
        OR lag((order_state, quantity, amount)) OVER walk IS DISTINCT FROM (order_state, quantity, amount)
), spans AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY id ORDER BY commit_order) AS valid_to FROM turns
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY commit_order) AS version_no,
       order_state, quantity, amount, committed_at AS valid_from, valid_to
FROM spans
WHERE NOT deletes
