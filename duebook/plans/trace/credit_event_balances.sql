-- uses: credit_history
SELECT acct_no, doc_no, line_no, invoice_no, doc_date, seq, change_date, COLUMNS('balance')
FROM credit_history
