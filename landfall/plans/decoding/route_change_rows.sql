SELECT db_name, tbl_name, change_type,
       CASE WHEN 'none' NOT IN (db_name, tbl_name) THEN 'ods_' || db_name || '.' || tbl_name END AS target_table,
       CASE WHEN target_table IS NOT NULL AND change_type = 'INSERT' THEN 'append'
            ELSE 'quarantine' END AS default_action,
       CASE WHEN target_table IS NOT NULL AND change_type = 'UPDATE' THEN 'merge'
            ELSE default_action END AS action_with_updates,
       count(*) AS row_count
FROM change_rows
GROUP BY db_name, tbl_name, change_type
