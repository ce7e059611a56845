-- uses: overdue_invoices, aging_report, unshipped_invoices
WITH chased AS (
    SELECT company_no, invoice_no, count(*) AS n, sum(oa) AS oa FROM overdue_invoices GROUP BY ALL
), aged AS (
    SELECT company_no, invoice_no, count(*) AS n, sum(oa) AS oa
    FROM aging_report
    WHERE doc_total > 0 AND due_date::DATE < DATE '2025-06-30'
    GROUP BY ALL
)
SELECT
    coalesce(c.company_no, a.company_no) AS company_no,
    coalesce(c.invoice_no, a.invoice_no) AS invoice_no,
    CASE WHEN a.n IS NULL THEN 'overdue_only' WHEN c.n IS NULL THEN 'aging_only' ELSE 'amounts_differ' END AS finding,
    coalesce(c.n, 0) AS overdue_rows, coalesce(a.n, 0) AS aging_rows,
    coalesce(c.oa, 0) AS overdue_oa, coalesce(a.oa, 0) AS aging_oa,
    EXISTS (FROM unshipped_invoices u WHERE u.invoice_no = coalesce(c.invoice_no, a.invoice_no)) AS is_unshipped
FROM chased c
FULL JOIN aged a ON c.company_no IS NOT DISTINCT FROM a.company_no AND c.invoice_no IS NOT DISTINCT FROM a.invoice_no
WHERE a.n IS NULL OR c.n IS NULL OR overdue_oa <> aging_oa
