WITH checked AS (
    SELECT topic, msg_partition, msg_offset, NULL::INT AS row_pos,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN coalesce(json_type(doc, 'data'), 'NULL') = 'NULL' OR len(elements) = 0 THEN 'no_data'
                WHEN elements IS NULL THEN 'bad_data' END AS reason
    FROM envelopes
    UNION ALL
    SELECT topic, msg_partition, msg_offset, row_pos,
           CASE WHEN coalesce(json_type(element), 'NULL') = 'NULL' THEN 'null_row'
                WHEN json_type(element) <> 'OBJECT' THEN 'bad_row'
                WHEN 'none' IN (db_name, tbl_name) THEN 'no_target'
                WHEN change_type NOT IN ('INSERT', 'UPDATE') THEN 'unsupported_type' END
    FROM (SELECT *, unnest(elements) AS element, unnest(range(len(elements)))::INT AS row_pos FROM envelopes)
)
SELECT * FROM checked WHERE reason IS NOT NULL
