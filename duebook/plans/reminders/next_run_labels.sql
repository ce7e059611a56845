WITH days AS (
    SELECT logged_at::DATE AS run_day FROM reminder_log UNION SELECT DATE '2025-06-30'
), slots AS (
    SELECT run_day, unnest(['dry-run', 'test', 'trial-safe', 'trial', 'prod', 'run']) AS run_mode FROM days
), numbered AS (
    SELECT *, unnest(generate_series(1, 1 + (SELECT count(DISTINCT run_label) FROM reminder_log)))::INT AS run_no
        FROM slots
), labelled AS (
    SELECT *, format('{} ({} {})', run_day::VARCHAR, run_mode, run_no) AS run_label FROM numbered
)
FROM labelled ANTI JOIN reminder_log USING (run_label)
QUALIFY run_no = min(run_no) OVER (PARTITION BY run_day, run_mode)
