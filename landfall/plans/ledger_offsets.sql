-- One row per ledger entry, side (start or end) and partition that a well-formed position names.
WITH sides AS (
    SELECT entry_id, 'start' AS side, start_offset AS text FROM offset_ledger
    UNION ALL
    SELECT entry_id, 'end', end_offset FROM offset_ledger
), docs AS MATERIALIZED (
    SELECT entry_id, side, text::JSON AS doc FROM sides
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), topics AS MATERIALIZED (
    SELECT entry_id, side, t.key AS topic, t.value AS partitions
    FROM docs, json_each(doc) t
    QUALIFY bool_and(t.type = 'OBJECT') OVER (PARTITION BY entry_id, side)
)
SELECT entry_id, side, topic,
       try_cast(p.key AS INT) AS msg_partition, try_cast(p.value AS BIGINT) AS next_offset
FROM topics, json_each(partitions) p
QUALIFY bool_and(
    regexp_full_match(p.key, '-?[0-9]+') AND p.type IN ('BIGINT', 'UBIGINT')
    AND msg_partition IS NOT NULL AND next_offset IS NOT NULL
) OVER (PARTITION BY entry_id, side)
