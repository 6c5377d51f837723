WITH RECURSIVE moves AS (
    SELECT db_name, tbl_name, old_json ->> 'id' AS former_id, id
    FROM change_rows
    WHERE is_named AND change_type = 'UPDATE' AND former_id <> id
    QUALIFY row_number() OVER (PARTITION BY db_name, tbl_name, former_id ORDER BY commit_order DESC) = 1
), paths AS (
    SELECT db_name, tbl_name, former_id, id, [former_id] AS passed FROM moves
    UNION ALL
    SELECT p.db_name, p.tbl_name, p.former_id, m.id, list_append(passed, p.id)
    FROM paths p JOIN moves m ON m.db_name = p.db_name AND m.tbl_name = p.tbl_name AND m.former_id = p.id
    WHERE NOT list_contains(passed, p.id)
), ends AS (
    SELECT db_name, tbl_name, former_id, id AS final_id, len(passed) AS hop_count
    FROM paths p ANTI JOIN moves m ON m.db_name = p.db_name AND m.tbl_name = p.tbl_name AND m.former_id = p.id
)
SELECT db_name, tbl_name, former_id, final_id, hop_count
FROM moves LEFT JOIN ends USING (db_name, tbl_name, former_id)
