-- uses: document_balances
SELECT doc_no, line_no, invoice_no, doc_status, doc_total, c_doc_total, open_balance, c_open_balance
FROM document_balances
