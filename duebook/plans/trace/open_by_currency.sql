-- uses: document_balances
SELECT doc_no, line_no, invoice_no, doc_status, currency_state, open_balance, c_open_balance
FROM document_balances
WHERE CASE currency_state WHEN 0 THEN open_balance WHEN 1 THEN c_open_balance END > 0
