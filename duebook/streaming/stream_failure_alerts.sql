WITH attempts AS (
    SELECT *,
        max(logged_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY customer_name, company_no) AS last_success_at
    FROM reminder_log
    WHERE (contains(run_label, '(prod ') OR contains(run_label, '(trial '))
        AND customer_name IS NOT NULL AND company_no IS NOT NULL
)
SELECT
    customer_name, company_no, count(DISTINCT logged_at) AS failures, min(logged_at) AS first_failed_at,
    max(logged_at) AS last_failed_at, last_success_at,
    last(total_amount ORDER BY logged_at, total_amount) AS total_amount
FROM attempts
WHERE status = 'FAILED' AND coalesce(logged_at > last_success_at, true)
GROUP BY customer_name, company_no, last_success_at
