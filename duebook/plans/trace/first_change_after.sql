-- uses: credit_history
SELECT
    acct_no, doc_no, line_no, invoice_no, doc_date, seq, change_date,
    row_number() OVER (PARTITION BY acct_no, doc_no, line_no, invoice_no, doc_date ORDER BY seq) AS rank
FROM credit_history
WHERE side = 'future'
