-- uses: credit_running_total
SELECT
    acct_no, doc_no, line_no, invoice_no, doc_date, seq, doc_total, c_doc_total, void_total, c_void_total, change_date,
    CASE change_date > TIMESTAMP '2025-06-30 12:00:00' WHEN true THEN 'future' WHEN false THEN 'past' END AS side,
    change_amount, c_change_amount,
    doc_total - void_total + used - change_amount AS balance_before,
    doc_total - void_total + used AS balance_after,
    c_doc_total - c_void_total + c_used - c_change_amount AS c_balance_before,
    c_doc_total - c_void_total + c_used AS c_balance_after
FROM credit_running_total
