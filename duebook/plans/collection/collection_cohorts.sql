-- uses: invoice_settlements, invoice_receipts
WITH horizons AS (
    SELECT *, last_day(cohort_month + to_months(months_after)) AS through
    FROM (
        SELECT *, date_trunc('month', inv_day)::DATE AS cohort_month, unnest(range(13))::INT AS months_after
        FROM invoice_settlements
    )
    WHERE through <= DATE '2025-06-30'
), received AS (
    SELECT *,
        (SELECT sum(r.amount) FROM invoice_receipts r WHERE r.doc_no = h.doc_no AND applied_day <= through) AS so_far
    FROM horizons h
)
SELECT
    company_no, cohort_month, months_after, count(*) AS invoices, sum(amount) AS billed,
    coalesce(sum(so_far), 0) AS collected, count(*) FILTER (settled_day <= through) AS settled_invoices,
    collected / billed AS collected_share
FROM received
GROUP BY company_no, cohort_month, months_after
