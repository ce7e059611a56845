WITH dated AS (
    SELECT *, date_trunc('month', period_date)::DATE AS month_start,
        entered_at >= month_start + INTERVAL 1 MONTH AS late
    FROM payments
    WHERE period_date IS NOT NULL AND doc_status <> 11
)
SELECT
    month_start, count(*) AS postings, count(*) FILTER (late) AS late_postings,
    coalesce(sum(if(late, 0, amount)), 0) AS amount_at_close,
    coalesce(sum(if(late, amount, 0)), 0) AS late_amount,
    coalesce(sum(amount), 0) AS amount_final,
    (max(entered_at::DATE) FILTER (late) - last_day(month_start))::INT AS max_days_after_close
FROM dated
GROUP BY month_start
