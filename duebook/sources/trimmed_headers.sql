SELECT * REPLACE (trim(doc_no, ' ') AS doc_no, trim(invoice_no, ' ') AS invoice_no)
FROM invoice_headers
