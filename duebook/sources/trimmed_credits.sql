SELECT * REPLACE (
    trim(doc_no, ' ') AS doc_no, trim(line_no, ' ') AS line_no,
    trim(invoice_no, ' ') AS invoice_no, trim(acct_no, ' ') AS acct_no
)
FROM credits
