WITH live AS (
    SELECT *, logged_at::DATE AS run_day, dense_rank() OVER (ORDER BY logged_at::DATE) AS day_no
    FROM reminder_log
    WHERE contains(run_label, '(prod ')
), numbered AS (
    SELECT *, day_no - dense_rank() OVER (PARTITION BY customer_name, company_no ORDER BY day_no) AS streak
    FROM live
    WHERE customer_name IS NOT NULL AND company_no IS NOT NULL
)
SELECT
    customer_name, company_no, min(run_day) AS first_day, max(run_day) AS last_day, count(DISTINCT run_day) AS run_days,
    count(DISTINCT run_day) FILTER (status = 'SUCCESS') AS days_reached, max(total_amount) AS peak_amount
FROM numbered
GROUP BY customer_name, company_no, streak
HAVING run_days >= 4
