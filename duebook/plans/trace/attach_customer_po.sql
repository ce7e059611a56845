-- uses: open_invoices, trimmed_headers, customer_po
SELECT o.doc_no, line_no, invoice_no, o.doc_status, po.customer_po
FROM open_invoices o
LEFT JOIN trimmed_headers h USING (invoice_no)
LEFT JOIN customer_po po ON po.doc_no = h.doc_no
