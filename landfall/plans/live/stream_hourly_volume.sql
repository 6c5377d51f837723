SELECT date_trunc('hour', msg_time) AS hour_start, coalesce(stage_key, 'malformed') AS stage_key,
       count(*) AS message_count, sum(object_count)::BIGINT AS row_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS byte_count
FROM envelopes
GROUP BY 1, 2
