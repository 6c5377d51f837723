-- The smallest offset that any job's current entry gives for each partition.
SELECT topic, msg_partition, min(next_offset) AS next_offset
FROM ledger_offsets
WHERE side = 'end'
  AND entry_id IN (SELECT max(entry_id) FROM offset_ledger WHERE status = 9 GROUP BY job_name)
GROUP BY ALL
