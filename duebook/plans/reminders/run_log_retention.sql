SELECT
    run_label,
    if(max(logged_at) < TIMESTAMP '2025-04-01', 'expired', 'kept') AS outcome,
    max(logged_at) AS last_logged_at,
    count(*) AS rows_before,
    if(outcome = 'kept', count(DISTINCT entry), 0) AS rows_after,
    if(outcome = 'kept', 0, count(DISTINCT nullif(saved_file, ''))) AS letters_to_remove
FROM reminder_log entry
GROUP BY run_label
