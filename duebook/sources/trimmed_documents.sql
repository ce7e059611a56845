SELECT * REPLACE (
    trim(doc_no, ' ') AS doc_no, trim(line_no, ' ') AS line_no, trim(invoice_no, ' ') AS invoice_no,
    trim(acct_no, ' ') AS acct_no, trim(sub_code, ' ') AS sub_code, trim(doc_category, ' ') AS doc_category,
    trim(parent_category, ' ') AS parent_category, trim(parent_doc_no, ' ') AS parent_doc_no,
    trim(salesperson, ' ') AS salesperson, trim(currency, ' ') AS currency
)
FROM ar_documents
