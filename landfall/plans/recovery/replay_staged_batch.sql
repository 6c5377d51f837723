SELECT batch_no, stage_key, count(*) AS row_count, count(DISTINCT id) AS id_count
FROM waiting_lines
WHERE row_json IS NOT NULL
GROUP BY ALL
