-- uses: open_invoices, numbered_cheques, trimmed_headers, customer_po
WITH listed AS (
    FROM open_invoices
    WHERE company_no NOT IN (3, 7) AND invoice_no IN ('10000010', '10000020', '10000030', '10000080')
), paid AS (
    SELECT invoice_no, sum(amount) AS paid, sum(c_amount) AS c_paid
    FROM listed JOIN numbered_cheques USING (invoice_no)
    GROUP BY invoice_no
)
SELECT
    o.company_no, o.invoice_no, customer_name, currency, doc_date, due_date,
    round(COLUMNS(['doc_total', 'c_doc_total', 'open_balance', 'c_open_balance']), 2)::DECIMAL(19, 2),
    round(o.doc_total - coalesce(p.paid, 0), 2)::DECIMAL(19, 2) AS oa,
    round(o.c_doc_total - coalesce(p.c_paid, 0), 2)::DECIMAL(19, 2) AS c_oa,
    post_gl_date, po.customer_po
FROM listed o
LEFT JOIN paid p ON p.invoice_no = o.invoice_no
LEFT JOIN trimmed_headers h ON h.invoice_no = o.invoice_no
LEFT JOIN customer_po po ON po.doc_no = h.doc_no
