WITH declared AS (
    SELECT db_name, tbl_name, doc ->> '$.pkNames[*]' AS key_fields
    FROM depot_envelopes
    WHERE is_named AND list_distinct(json_type(doc, '$.pkNames[*]')) = ['VARCHAR']
    QUALIFY row_number() OVER (
        PARTITION BY db_name, tbl_name
        ORDER BY es DESC NULLS LAST, ts DESC NULLS LAST, msg_time DESC, topic DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), keyed AS (
    SELECT *, [fields[name] FOR name IN key_fields] AS key_values,
           list_count(key_values) = len(key_values) AS has_key
    FROM (
        SELECT db_name, tbl_name, commit_order, row_json::MAP(VARCHAR, VARCHAR) AS fields
        FROM depot_rows WHERE is_named AND change_type IN ('INSERT', 'UPDATE')
        UNION ALL SELECT 'depot', 'stock', NULL, to_json(t)::MAP(VARCHAR, VARCHAR) FROM ods_stock t
    ) LEFT JOIN declared USING (db_name, tbl_name)
), winners AS (
    SELECT * FROM keyed WHERE has_key AND commit_order IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY db_name, tbl_name, key_values ORDER BY fields['updatetime'] DESC NULLS LAST, commit_order DESC
    ) = 1
)
SELECT db_name, tbl_name, if(has_key, array_to_string(key_values, '|'), NULL) AS key_text,
       fields['updatetime'] AS updatetime, json_merge_patch('{}', to_json(fields))::VARCHAR AS row_json
FROM (
    SELECT * FROM winners
    UNION ALL
    SELECT * FROM keyed ANTI JOIN winners USING (db_name, tbl_name, key_values) WHERE commit_order IS NULL
)
