-- Every object in a data array. The two order columns sort as commit and arrival order do.
WITH placed AS (
    SELECT * EXCLUDE (doc, elements, msg_value),
           dense_rank() OVER (ORDER BY msg_value) AS value_no,
           unnest(elements) AS row_json,
           unnest(range(len(elements)))::INT AS row_pos,
           unnest(CASE WHEN json_type(doc, 'old') = 'ARRAY' THEN json_extract(doc, '$.old[*]') END) AS old_element
    FROM envelopes
)
SELECT * EXCLUDE (old_element),
       CASE WHEN json_type(old_element) = 'OBJECT' THEN old_element END AS old_json,
       row_json ->> 'id' AS id,
       row_json ->> 'updatetime' AS updatetime,
       is_named AND change_type IN ('INSERT', 'UPDATE', 'DELETE') AND id IS NOT NULL AS is_keyed,
       dense_rank() OVER (ORDER BY msg_time, topic, msg_partition, msg_offset, row_pos) AS arrival_order,
       dense_rank() OVER (
           ORDER BY es NULLS FIRST, ts NULLS FIRST, msg_time, topic, msg_partition, msg_offset, row_pos
       ) AS commit_order
FROM placed
WHERE json_type(row_json) = 'OBJECT'
