WITH RECURSIVE paths AS (
    SELECT DISTINCT id, id AS root_id, [id] AS passed
    FROM change_rows
    WHERE is_keyed AND db_name = 'shop' AND tbl_name = 'members' AND change_type = 'DELETE'
    UNION
    SELECT m.id, root_id, list_append(passed, m.id)
    FROM paths JOIN ods_members m ON m.parent_id = paths.id
    WHERE NOT list_contains(passed, m.id)
)
SELECT id, root_id, len(passed) - 1 AS depth
FROM paths
QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, root_id) = 1
