-- uses: trimmed_documents
SELECT doc_no, line_no, invoice_no, doc_status, customer_name
FROM trimmed_documents
WHERE customer_name NOT ILIKE '%affiliate%'
