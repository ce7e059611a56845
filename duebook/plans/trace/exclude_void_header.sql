-- uses: trimmed_documents, trimmed_headers
SELECT d.doc_no, line_no, invoice_no, d.doc_status
FROM trimmed_documents d LEFT JOIN trimmed_headers h USING (invoice_no)
WHERE h.doc_status IS DISTINCT FROM 11
