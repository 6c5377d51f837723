WITH winners AS (
    SELECT * FROM waiting_lines
    WHERE stage_key = 'shop-orders-UPDATE' AND row_json IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY updatetime DESC NULLS LAST, batch_no DESC, file_name DESC, line_no DESC
    ) = 1
)
SELECT id, o.order_state AS old_state, w.row_json ->> 'order_state' AS new_state,
       o.amount AS old_amount, w.row_json ->> 'amount' AS new_amount,
       o.updatetime AS old_updatetime, w.updatetime AS new_updatetime,
       o.updatetime IS NOT NULL AND (w.updatetime IS NULL OR w.updatetime < o.updatetime) AS is_stale
FROM ods_orders o JOIN winners w USING (id)
