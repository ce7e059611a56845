-- uses: trimmed_documents
SELECT doc_no, line_no, invoice_no, doc_status, company_no
FROM trimmed_documents
WHERE company_no NOT IN (3, 7)
