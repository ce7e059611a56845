-- uses: trimmed_payments, invoice_cheques
WITH postings AS (
    SELECT pay_doc_no AS doc_no, sum(coalesce(amount, 0)) AS total
    FROM trimmed_payments
    WHERE pay_category = 'IV' AND doc_status <> 11 AND period_date <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY 1
), cheques AS (
    SELECT doc_no, sum(coalesce(amount, 0)) AS total
    FROM invoice_cheques
    WHERE applied_at <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY 1
)
SELECT
    doc_no, coalesce(p.total, 0) AS posted, coalesce(c.total, 0) AS applied, posted - applied AS difference,
    CASE WHEN c.total IS NULL THEN 'no_cheque' WHEN p.total IS NULL THEN 'no_posting' ELSE 'amounts_differ' END
        AS finding
FROM postings p FULL JOIN cheques c USING (doc_no)
WHERE doc_no IS NOT NULL AND abs(difference) >= 0.01
