WITH jobs AS (
    SELECT job_name, max(entry_id) FILTER (status = 9) AS entry_id, count(*) FILTER (status = 9) AS current_entries
    FROM offset_ledger
    GROUP BY job_name
)
SELECT jobs.job_name, entry_id, coalesce(end_offset, 'earliest') AS resume_offset, current_entries
FROM jobs LEFT JOIN offset_ledger USING (entry_id)
