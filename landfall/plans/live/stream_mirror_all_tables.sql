WITH lasts AS (
    SELECT * FROM change_rows
    WHERE is_keyed AND es IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY db_name, tbl_name, id ORDER BY commit_order DESC) = 1
)
SELECT db_name, tbl_name, id, updatetime, epoch_ms(es) AS committed_at, row_json::VARCHAR AS row_json
FROM lasts r
WHERE change_type <> 'DELETE' AND NOT EXISTS (
    SELECT 1 FROM envelopes t
    WHERE t.is_named AND t.change_type = 'TRUNCATE'
      AND t.db_name = r.db_name AND t.tbl_name = r.tbl_name AND t.es >= r.es
)
