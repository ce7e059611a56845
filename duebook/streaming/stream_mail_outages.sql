WITH attempts AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, logged_at) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM (SELECT DISTINCT * FROM reminder_log WHERE status IN ('SUCCESS', 'FAILED'))
)
SELECT
    run_label, window_start, count(*) AS attempts, count(*) FILTER (status = 'FAILED') AS failures,
    count(*) >= 5 AND 2 * failures >= count(*) AS is_outage
FROM attempts
GROUP BY run_label, window_start
