SELECT * EXCLUDE (arrival_order),
       max(updatetime) OVER (
           PARTITION BY db_name, tbl_name, id ORDER BY arrival_order
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before
FROM (
    SELECT DISTINCT topic, msg_partition, msg_offset, row_pos, db_name, tbl_name, id, updatetime, arrival_order
    FROM change_rows
    WHERE is_keyed AND change_type <> 'DELETE'
)
QUALIFY updatetime < newest_before
