WITH sides AS (
    SELECT stage_key, row_json, true AS is_sent FROM depot_rows
    UNION ALL
    SELECT stage_key,
           CASE WHEN json_valid(row_json) THEN CASE WHEN json_type(row_json) = 'OBJECT' THEN row_json::JSON END END,
           false
    FROM depot_landed
), copies AS (
    SELECT stage_key, count(*) FILTER (is_sent) AS expected, count(*) FILTER (NOT is_sent) AS landed
    FROM sides
    GROUP BY stage_key,
             list_sort([e FOR e IN map_entries(row_json::MAP(VARCHAR, VARCHAR)) IF e.value IS NOT NULL])
)
SELECT stage_key, sum(expected)::BIGINT AS expected_count, sum(landed)::BIGINT AS landed_count,
       sum(greatest(expected - landed, 0))::BIGINT AS lost_count,
       sum(if(expected > 0, greatest(landed - expected, 0), 0))::BIGINT AS doubled_count,
       sum(if(expected = 0, landed, 0))::BIGINT AS unknown_count,
       bool_and(expected = landed) AS is_intact
FROM copies
GROUP BY stage_key
