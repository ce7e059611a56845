-- uses: invoice_settlements, invoice_receipts
WITH entries AS (
    SELECT acct_no, inv_day AS entry_day, 'invoice' AS entry_type, doc_no, amount FROM invoice_settlements
    UNION ALL
    SELECT acct_no, applied_day, 'receipt', doc_no, -sum(r.amount)
    FROM invoice_settlements JOIN invoice_receipts r USING (doc_no)
    GROUP BY acct_no, applied_day, doc_no
)
SELECT acct_no, row_number() OVER so_far AS entry_no, entry_day, entry_type, doc_no, amount,
    sum(amount) OVER so_far AS balance
FROM entries
WINDOW so_far AS (PARTITION BY acct_no ORDER BY entry_day, entry_type = 'receipt', doc_no)
