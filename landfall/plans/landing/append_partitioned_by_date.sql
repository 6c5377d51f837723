SELECT stage_key,
       CASE WHEN length(created) = 19 AND try_cast(created AS TIMESTAMP)::VARCHAR = created
            THEN created[:10] ELSE 'unknown' END AS partition_date,
       count(*) AS row_count, count(DISTINCT id) AS id_count
FROM (SELECT *, row_json ->> 'createtime' AS created FROM waiting_lines)
WHERE row_json IS NOT NULL AND ends_with(stage_key, '-INSERT')
GROUP BY ALL
