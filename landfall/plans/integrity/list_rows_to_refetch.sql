WITH unreadable AS (
    SELECT DISTINCT nullif(named.db, '') AS db_name, nullif(named.tbl, '') AS tbl_name,
           if(named.db <> '', named.id, NULL) AS id, msg_time AS lost_at, topic, msg_partition, msg_offset,
           if(doc IS NULL, 'malformed', 'bad_data') AS reason
    FROM (
        SELECT *, regexp_extract(try(decode(msg_key)), '(?s)^([^.]+)\.([^:]+):(.*)$', ['db', 'tbl', 'id']) AS named
        FROM envelopes WHERE is_unreadable
    )
), lost AS (
    SELECT * FROM unreadable
    QUALIFY id IS NULL OR row_number() OVER (
        PARTITION BY db_name, tbl_name, id ORDER BY lost_at DESC, topic DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), readable AS (
    SELECT db_name, tbl_name, id, epoch_ms(max(es)) AS last_commit_at FROM change_rows WHERE is_keyed GROUP BY ALL
)
SELECT * FROM lost LEFT JOIN readable USING (db_name, tbl_name, id)
WHERE coalesce(last_commit_at < lost_at, true)
