-- uses: trimmed_documents
SELECT
    doc_no, line_no, invoice_no, doc_status,
    CASE doc_status WHEN 1 THEN 'Pending' WHEN 11 THEN 'Void' WHEN 13 THEN 'Posted(GL)' WHEN 21 THEN 'Invoice(A/R)'
        ELSE doc_status::VARCHAR END AS status
FROM trimmed_documents
