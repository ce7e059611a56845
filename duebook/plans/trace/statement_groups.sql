-- uses: overdue_invoices
SELECT
    customer_name, company_no,
    first(acct_no ORDER BY due_date, invoice_no NULLS FIRST, acct_no) FILTER (acct_no IS NOT NULL) AS acct_no,
    count(*) AS invoice_count,
    sum(c_oa) AS total_amount,
    (DATE '2025-06-30' - min(due_date)::DATE)::INT AS max_days_overdue,
    count(DISTINCT o.acct_no) > 1 OR count(DISTINCT currency) > 1 AS is_mixed
FROM overdue_invoices o
GROUP BY customer_name, company_no
