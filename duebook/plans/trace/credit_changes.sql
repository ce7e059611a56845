-- uses: credit_movements
SELECT
    acct_no, doc_no, line_no, invoice_no, doc_date, doc_total, c_doc_total, void_total, c_void_total, change_date,
    sum(moved) AS change_amount, sum(c_moved) AS c_change_amount
FROM credit_movements
GROUP BY ALL
