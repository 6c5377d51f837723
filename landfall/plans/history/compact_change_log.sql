WITH changes AS (
    SELECT * FROM change_rows
    WHERE is_keyed
    QUALIFY row_number() OVER (PARTITION BY value_no, row_pos ORDER BY commit_order) = 1
), summaries AS (
    SELECT db_name, tbl_name, id, count(*) AS change_count,
           first(change_type ORDER BY commit_order) AS first_type,
           last(change_type ORDER BY commit_order) AS last_type,
           last(updatetime ORDER BY commit_order) AS updatetime
    FROM changes
    GROUP BY ALL
), last_values AS (
    SELECT db_name, tbl_name, changes.id, f.key, last(f.value ORDER BY commit_order) AS value
    FROM changes, json_each(row_json) f
    GROUP BY ALL
), folded AS (
    SELECT db_name, tbl_name, id, json_group_object(key, value)::VARCHAR AS row_json
    FROM last_values
    GROUP BY db_name, tbl_name, id
)
SELECT db_name, tbl_name, id,
       CASE WHEN last_type = 'DELETE' THEN 'DELETE' WHEN first_type = 'INSERT' THEN 'INSERT'
            ELSE 'UPDATE' END AS net_type,
       change_count, updatetime, row_json
FROM summaries JOIN folded USING (db_name, tbl_name, id)
WHERE NOT (first_type = 'INSERT' AND last_type = 'DELETE')
