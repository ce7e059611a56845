-- uses: owed_lines, unvoided_documents, trimmed_headers, customer_po
SELECT
    o.company_no, o.invoice_no, acct_no, customer_name, currency, doc_date, due_date,
    round(COLUMNS(['doc_total', 'c_doc_total', 'open_balance', 'c_open_balance', 'oa', 'c_oa']), 2)::DECIMAL(19, 2),
    post_gl_date, po.customer_po
FROM owed_lines o
JOIN unvoided_documents u ON u.doc_no = o.doc_no
LEFT JOIN trimmed_headers h ON h.invoice_no = o.invoice_no
LEFT JOIN customer_po po ON po.doc_no = h.doc_no
WHERE c_oa >= 1 AND due_date::DATE < DATE '2025-06-30' AND o.company_no NOT IN (3, 7)
    AND customer_name NOT ILIKE '%affiliate%'
