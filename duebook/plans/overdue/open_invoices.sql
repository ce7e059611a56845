-- uses: document_balances
SELECT
    doc_no, line_no, invoice_no, company_no, acct_no, customer_name, doc_status, currency_state, currency,
    doc_date, due_date, post_gl_date, doc_total, c_doc_total, open_balance, c_open_balance
FROM document_balances
WHERE in_force AND CASE currency_state WHEN 0 THEN open_balance WHEN 1 THEN c_open_balance END > 0
