SELECT 'ods_shop.orders' AS destination, id, updatetime FROM ods_orders
UNION ALL SELECT 'ods_shop.goods', id, updatetime FROM ods_goods
UNION ALL SELECT 'ods_shop.members', id, updatetime FROM ods_members
UNION ALL
SELECT CASE WHEN row_json IS NOT NULL AND len(pieces) = 3 AND pieces[3] = 'INSERT'
                 AND pieces[1] NOT IN ('', 'none') AND pieces[2] NOT IN ('', 'none')
            THEN replace('ods_' || pieces[1] || '.' || pieces[2], '%2F', '/') ELSE 'error' END,
       id, updatetime
FROM (SELECT *, string_split(stage_key, '-') AS pieces FROM waiting_lines)
UNION ALL
SELECT CASE WHEN change_type = 'INSERT' AND 'none' NOT IN (db_name, tbl_name)
            THEN 'ods_' || db_name || '.' || tbl_name ELSE 'error' END,
       id, updatetime
FROM change_rows LEFT JOIN resume_offsets USING (topic, msg_partition)
WHERE coalesce(msg_offset >= next_offset, true)
