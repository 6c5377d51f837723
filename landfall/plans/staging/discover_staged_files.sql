SELECT stage_key, file_name, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count
FROM waiting_lines
GROUP BY ALL
