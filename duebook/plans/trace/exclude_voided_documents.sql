-- uses: open_invoices, unvoided_documents
SELECT doc_no, line_no, invoice_no, doc_status
FROM open_invoices JOIN unvoided_documents USING (doc_no)
