WITH marked AS (
    SELECT *, coalesce(msg_offset >= next_offset, true) AS is_pending,
           if(is_unreadable, NULL, es) AS committed,
           regexp_extract(try(decode(msg_key)), '(?s)^([^.]+)\.([^:]+):', ['db', 'tbl']) AS by_key
    FROM envelopes LEFT JOIN resume_offsets USING (topic, msg_partition)
    WHERE is_named AND object_count > 0 OR is_unreadable
)
SELECT if(is_named, db_name, nullif(by_key.db, '')) AS db_name,
       if(is_named, tbl_name, nullif(by_key.tbl, '')) AS tbl_name,
       sum(if(is_pending, 0, object_count))::BIGINT AS landed_rows,
       sum(if(is_pending, object_count, 0))::BIGINT AS pending_rows,
       epoch_ms(max(committed) FILTER (NOT is_pending)) AS newest_landed,
       epoch_ms(min(committed) FILTER (is_pending)) AS complete_before,
       count(*) FILTER (is_pending AND committed IS NULL) AS unplaced_messages
FROM marked
GROUP BY 1, 2
