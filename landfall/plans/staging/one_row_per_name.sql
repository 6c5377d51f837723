SELECT stage_key, row_json ->> 'name' AS name, count(*) OVER same_name AS row_count,
       file_name, line_no, line_text
FROM waiting_lines
WHERE row_json IS NOT NULL
WINDOW same_name AS (PARTITION BY stage_key, row_json ->> 'name')
QUALIFY row_number() OVER (same_name ORDER BY file_name, line_no) = 1
