-- uses: invoice_settlements
WITH due AS (
    SELECT *, least(settled_day, DATE '2025-06-30') - due_day AS delay
    FROM invoice_settlements
    WHERE due_day < DATE '2025-06-30'
)
SELECT
    acct_no, count(*) AS invoices,
    count(*) - count(*) FILTER (settled_day <= DATE '2025-06-30') AS unsettled,
    count(*) FILTER (delay > 0) AS late,
    list(delay ORDER BY delay)[(count(*) + 1) // 2]::INT AS median_delay,
    sum(delay * amount) / sum(amount) AS weighted_delay,
    avg((delay > 0)::INT) FILTER (year(due_day) = 2025) AS recent_late_share,
    avg((delay > 0)::INT) FILTER (year(due_day) < 2025) AS earlier_late_share
FROM due
GROUP BY acct_no
