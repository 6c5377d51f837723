-- The lines of .txt files in key folders; row_json is null unless the line is one JSON object.
SELECT *, row_json ->> 'id' AS id, row_json ->> 'updatetime' AS updatetime
FROM (
    SELECT *,
           substr(dir_name, 5) AS stage_key,
           CASE WHEN json_valid(line_text)
                THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS row_json
    FROM staged_lines
    WHERE starts_with(dir_name, 'key=') AND ends_with(file_name, '.txt')
)
