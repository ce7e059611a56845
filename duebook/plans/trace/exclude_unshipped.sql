-- uses: trimmed_documents, unshipped_invoices
SELECT doc_no, line_no, invoice_no, doc_status
FROM trimmed_documents ANTI JOIN unshipped_invoices USING (invoice_no)
