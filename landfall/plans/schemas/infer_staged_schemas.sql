WITH fields AS (
    SELECT stage_key, f.key AS field_name,
           CASE WHEN f.type IN ('BIGINT', 'UBIGINT') AND try_cast(f.value AS BIGINT) IS NOT NULL THEN 'long'
                WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN f.type = 'VARCHAR' THEN 'string'
                WHEN f.type = 'OBJECT' THEN 'struct'
                WHEN f.type <> 'NULL' THEN lower(f.type) END AS kind
    FROM waiting_lines, json_each(row_json) f
)
SELECT stage_key, field_name,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(*) AS present_count, count(*) - count(kind) AS null_count
FROM fields
GROUP BY stage_key, field_name
