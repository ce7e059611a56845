-- The cheque lines with which customers paid invoices.
SELECT trim(pay_doc_no, ' ') AS doc_no, amount, c_amount, applied_at
FROM check_lines
WHERE trim(pay_category, ' ') = 'IV' AND trim(doc_type, ' ') = 'AR'
