-- Every record with its decoded envelope; doc is null unless the value is one JSON object.
WITH texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM change_messages
), docs AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
    FROM texts
), parts AS (
    SELECT *,
           nullif(doc ->> 'database', '') AS given_db,
           nullif(doc ->> 'table', '') AS given_tbl,
           nullif(doc ->> 'type', '') AS given_type,
           CASE WHEN json_type(doc, 'es') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'es' AS BIGINT) END AS raw_es,
           CASE WHEN json_type(doc, 'ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(doc ->> 'ts' AS BIGINT) END AS raw_ts,
           CASE WHEN json_type(doc, 'data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS elements
    FROM docs
)
SELECT msg_key, msg_value, topic, msg_partition, msg_offset, msg_time, doc, elements,
       CASE WHEN doc IS NOT NULL THEN coalesce(given_db, 'none') END AS db_name,
       CASE WHEN doc IS NOT NULL THEN coalesce(given_tbl, 'none') END AS tbl_name,
       CASE WHEN doc IS NOT NULL THEN coalesce(given_type, 'none') END AS change_type,
       db_name || '-' || tbl_name || '-' || change_type AS stage_key,
       given_db IS NOT NULL AND given_tbl IS NOT NULL AS is_named,
       doc IS NULL OR coalesce(json_type(doc, 'data') NOT IN ('ARRAY', 'NULL'), false) AS is_unreadable,
       CASE WHEN raw_es BETWEEN 0 AND 253402300799999 THEN raw_es END AS es,
       CASE WHEN raw_ts BETWEEN 0 AND 253402300799999 THEN raw_ts END AS ts,
       coalesce(len([e FOR e IN elements IF json_type(e) = 'OBJECT']), 0) AS object_count
FROM parts
