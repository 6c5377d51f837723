WITH pairs AS (
    SELECT entry_id, job_name, lag(entry_id) OVER (PARTITION BY job_name ORDER BY entry_id) AS previous_id
    FROM offset_ledger
)
SELECT pairs.entry_id, job_name, s.topic, s.msg_partition,
       e.next_offset AS previous_end, s.next_offset AS this_start,
       if(this_start > previous_end, 'gap', 'overlap') AS finding, abs(this_start - previous_end) AS offset_count
FROM pairs
JOIN ledger_offsets s ON s.side = 'start' AND s.entry_id = pairs.entry_id
JOIN ledger_offsets e ON e.side = 'end' AND e.entry_id = previous_id
                     AND e.topic = s.topic AND e.msg_partition = s.msg_partition
WHERE s.next_offset <> e.next_offset
