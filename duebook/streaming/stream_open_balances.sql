-- uses: trimmed_documents, invoice_receipts
WITH invoices AS (
    SELECT doc_no, coalesce(sum(line_total), 0) AS invoice_total
    FROM (
        SELECT doc_no, max(doc_total) AS line_total
        FROM trimmed_documents
        WHERE doc_category = 'IV' AND doc_no IS NOT NULL
        GROUP BY doc_no, line_no
    )
    GROUP BY doc_no
)
SELECT
    doc_no, invoice_total, count(amount) AS receipts, coalesce(sum(amount), 0) AS paid, max(applied_at) AS last_paid_at,
    invoice_total - paid AS open_amount
FROM invoices LEFT JOIN invoice_receipts USING (doc_no)
GROUP BY doc_no, invoice_total
