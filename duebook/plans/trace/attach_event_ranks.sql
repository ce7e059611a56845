-- uses: credit_history, first_change_after, last_change_through
SELECT acct_no, doc_no, line_no, invoice_no, doc_date, seq, change_date, later.rank AS future_rank,
    earlier.rank AS past_rank
FROM credit_history
LEFT JOIN first_change_after later USING (acct_no, doc_no, line_no, invoice_no, doc_date, seq, change_date)
LEFT JOIN last_change_through earlier USING (acct_no, doc_no, line_no, invoice_no, doc_date, seq, change_date)
