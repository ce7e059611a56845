-- uses: invoice_settlements
WITH centres AS (
    SELECT acct_no, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount, count(*) AS account_invoices
    FROM invoice_settlements
    GROUP BY acct_no
), spreads AS (
    SELECT acct_no, list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2] AS typical_gap
    FROM invoice_settlements JOIN centres USING (acct_no)
    GROUP BY acct_no
)
SELECT doc_no, acct_no, amount, median_amount, typical_gap, account_invoices
FROM invoice_settlements JOIN centres USING (acct_no) JOIN spreads USING (acct_no)
WHERE account_invoices >= 10 AND amount > median_amount + 25 * typical_gap
