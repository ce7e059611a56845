-- uses: trimmed_documents, payment_totals
SELECT doc_no, line_no, invoice_no, doc_status, posted, c_posted
FROM trimmed_documents LEFT JOIN payment_totals USING (doc_no, doc_category, doc_status)
