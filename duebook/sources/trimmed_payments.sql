SELECT * REPLACE (trim(pay_doc_no, ' ') AS pay_doc_no, trim(pay_category, ' ') AS pay_category)
FROM payments
