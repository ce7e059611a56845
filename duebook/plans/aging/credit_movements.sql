-- Every pairing of a credit line with a refund or a cheque; a line without cheques moves by 0.
-- uses: issued_credits
SELECT c.*, 'refund' AS origin, r.doc_date AS own_date, r.doc_date AS change_date, r.doc_total AS moved,
    r.c_doc_total AS c_moved
FROM issued_credits c
JOIN refunds r ON trim(r.ledger, ' ') = 'AP' AND trim(r.acct_no, ' ') = c.acct_no AND trim(r.doc_no, ' ') = c.doc_no
    AND trim(r.line_no, ' ') = c.line_no AND trim(r.invoice_no, ' ') = c.invoice_no
UNION ALL
SELECT c.*, 'cheque', check_date, coalesce(check_date, updated_at), coalesce(applied, 0), coalesce(c_applied, 0)
FROM issued_credits c
LEFT JOIN check_headers h ON trim(h.acct_no, ' ') = c.acct_no AND trim(credit_doc_no, ' ') = c.doc_no
    AND trim(credit_line_no, ' ') = c.line_no
