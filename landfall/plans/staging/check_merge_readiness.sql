WITH updates AS (
    SELECT * FROM waiting_lines WHERE row_json IS NOT NULL AND ends_with(stage_key, '-UPDATE')
), tied AS (
    SELECT stage_key
    FROM (SELECT * FROM updates WHERE id IS NOT NULL
          QUALIFY updatetime = max(updatetime) OVER (PARTITION BY stage_key, id))
    GROUP BY stage_key, id
    HAVING count(DISTINCT line_text) > 1
)
SELECT stage_key, count(*) AS row_count,
       count(*) - count(id) AS no_id,
       count(*) - count(updatetime) AS no_updatetime,
       (SELECT count(*) FROM tied WHERE tied.stage_key = updates.stage_key) AS tied_ids,
       no_id = 0 AND no_updatetime = 0 AS is_ready
FROM updates
GROUP BY stage_key
