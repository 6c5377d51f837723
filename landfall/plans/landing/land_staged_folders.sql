SELECT dir_name,
       CASE WHEN row_json IS NOT NULL AND len(pieces) = 3 AND pieces[3] = 'INSERT'
                 AND pieces[1] NOT IN ('', 'none') AND pieces[2] NOT IN ('', 'none')
            THEN 'ods_' || pieces[1] || '.' || pieces[2] ELSE 'error' END AS destination,
       count(*) AS line_count, count(DISTINCT id) AS id_count
FROM (SELECT *, string_split(stage_key, '-') AS pieces FROM waiting_lines)
GROUP BY ALL
