-- uses: trimmed_documents
SELECT doc_no, line_no, invoice_no, doc_status, updated_at
FROM trimmed_documents
WHERE CASE doc_status = 11 WHEN true THEN updated_at > TIMESTAMP '2025-06-30 12:00:00' WHEN false THEN true END
