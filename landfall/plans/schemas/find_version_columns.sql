WITH updates AS MATERIALIZED (
    SELECT db_name, tbl_name, row_json::MAP(VARCHAR, JSON) AS fields, old_json,
           count(*) OVER (PARTITION BY db_name, tbl_name) AS update_count
    FROM change_rows WHERE is_named AND change_type = 'UPDATE' AND old_json IS NOT NULL
), pairs AS (
    SELECT db_name, tbl_name, update_count, f.key AS col_name,
           f.value ->> '$' AS old_text, fields[f.key] ->> '$' AS new_text
    FROM updates, json_each(old_json) f
), steps AS (
    SELECT *, CASE WHEN regexp_full_match(old_text, '-?[0-9]+(\.[0-9]+)?')
                    AND regexp_full_match(new_text, '-?[0-9]+(\.[0-9]+)?')
                   THEN sign(new_text::DOUBLE - old_text::DOUBLE)
                   WHEN new_text > old_text THEN 1
                   WHEN new_text < old_text THEN -1 END AS step
    FROM pairs
), counted AS (
    SELECT db_name, tbl_name, col_name, update_count,
           count(*) FILTER (step > 0) AS raised_count, count(*) FILTER (step < 0) AS lowered_count,
           raised_count > 0 AND 100 * lowered_count <= raised_count AS is_steady
    FROM steps GROUP BY db_name, tbl_name, col_name, update_count
)
SELECT * EXCLUDE (is_steady),
       is_steady AND rank() OVER (PARTITION BY db_name, tbl_name, is_steady ORDER BY raised_count DESC) = 1 AS is_version
FROM counted
