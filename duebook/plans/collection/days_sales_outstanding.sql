-- uses: invoice_settlements, invoice_receipts
WITH movements AS (
    SELECT company_no, date_trunc('month', inv_day) AS moved_in, amount AS charged, 0 AS received
        FROM invoice_settlements
    UNION ALL
    SELECT company_no, date_trunc('month', applied_day), 0, r.amount
    FROM invoice_settlements JOIN invoice_receipts r USING (doc_no)
), by_month AS (
    SELECT *, unnest(generate_series(DATE '2023-07-01', DATE '2025-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM movements
)
SELECT
    company_no, month_start,
    sum(if(moved_in = month_start, charged, 0)) AS billed,
    sum(if(moved_in = month_start, received, 0)) AS collected,
    sum(if(moved_in <= month_start, charged - received, 0)) AS closing_balance,
    closing_balance * date_diff('day', month_start - INTERVAL 2 MONTH, month_start + INTERVAL 1 MONTH)
        / nullif(sum(charged) FILTER (moved_in BETWEEN month_start - INTERVAL 2 MONTH AND month_start), 0) AS dso
FROM by_month
GROUP BY company_no, month_start
