WITH exported AS (
    SELECT id::VARCHAR AS id, name, age::VARCHAR AS age, city, tier, parent_id::VARCHAR AS parent_id,
           strftime(createtime, '%Y-%m-%d %H:%M:%S') AS createtime,
           strftime(updatetime, '%Y-%m-%d %H:%M:%S') AS updatetime
    FROM member_export
), needed AS (
    SELECT id, 'INSERT' AS change_type, updatetime, to_json(exported) AS row_json
    FROM exported ANTI JOIN ods_members USING (id)
    UNION ALL
    SELECT id, 'UPDATE', updatetime, to_json(exported)
    FROM exported SEMI JOIN (SELECT * FROM ods_members EXCEPT SELECT * FROM exported) USING (id)
    UNION ALL
    SELECT DISTINCT id, 'DELETE', NULL, json_object('id', id)
    FROM ods_members ANTI JOIN exported USING (id)
    WHERE id IS NOT NULL
)
SELECT id, change_type, updatetime,
       json_object('database', 'shop', 'table', 'members', 'type', change_type, 'data', [row_json])::VARCHAR
           AS message_json
FROM needed
