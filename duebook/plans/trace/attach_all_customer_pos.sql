-- uses: trimmed_headers
SELECT h.doc_no, invoice_no, trim(po.customer_po, ' ') AS customer_po
FROM trimmed_headers h LEFT JOIN invoice_orders po ON trim(po.doc_no, ' ') = h.doc_no
