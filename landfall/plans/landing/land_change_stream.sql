SELECT CASE WHEN change_type = 'INSERT' AND 'none' NOT IN (db_name, tbl_name)
            THEN 'ods_' || db_name || '.' || tbl_name ELSE 'error' END AS destination,
       stage_key, id, updatetime
FROM change_rows
