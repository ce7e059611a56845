SELECT
    run_label, count(*) AS statements,
    count(*) FILTER (status IN ('SUCCESS', 'DRY_RUN')) AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'SKIPPED_NO_EMAIL') AS skipped,
    sum(invoice_count)::BIGINT AS invoice_count, sum(total_amount) AS total_amount,
    min(logged_at) AS started_at, max(logged_at) AS ended_at
FROM (SELECT DISTINCT * FROM reminder_log)
GROUP BY run_label
