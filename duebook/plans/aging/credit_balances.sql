-- uses: credit_row_as_of
SELECT
    acct_no, doc_no, line_no, invoice_no, doc_date, coalesce(side, 'undated') AS picked_from, change_date,
    round(if(side = 'past', balance_after, balance_before), 2)::DECIMAL(19, 2) AS balance
FROM credit_row_as_of
WHERE balance < 0
