SELECT topic, msg_partition,
       lag(msg_time) OVER (PARTITION BY topic, msg_partition ORDER BY msg_time) AS silent_from,
       msg_time AS silent_until, date_sub('second', silent_from, silent_until) AS silent_seconds
FROM change_messages
QUALIFY silent_until > silent_from + INTERVAL 1 HOUR
