-- uses: trimmed_documents, invoice_receipts
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY doc_no, line_no ORDER BY doc_total DESC NULLS LAST) = 1 AS is_greatest
    FROM trimmed_documents
    WHERE doc_category = 'IV' AND doc_no IS NOT NULL
), invoices AS (
    SELECT
        doc_no, min(acct_no) AS acct_no, min(company_no) AS company_no, min(inv_date)::DATE AS inv_day,
        min(due_date)::DATE AS due_day, sum(doc_total) FILTER (is_greatest) AS amount
    FROM ranked
    GROUP BY doc_no
    HAVING count(*) = count(*) FILTER (doc_status <> 11)
), progress AS (
    SELECT doc_no, applied_day, amount AS received,
        sum(amount) OVER (PARTITION BY doc_no ORDER BY applied_day) AS so_far
    FROM invoice_receipts
), settled AS (
    SELECT i.*, coalesce(sum(received), 0) AS paid, min(applied_day) FILTER (amount - so_far < 1) AS settled_day
    FROM (FROM invoices WHERE COLUMNS(*) IS NOT NULL AND amount >= 1) i
    LEFT JOIN progress USING (doc_no)
    GROUP BY ALL
)
SELECT *, (settled_day - due_day)::INT AS days_late
FROM settled
