-- CSV keeps whole seconds and cannot tell empty text from none.
-- uses: overdue_invoices
SELECT
    company_no, nullif(COLUMNS(['invoice_no', 'acct_no', 'customer_name', 'currency']), ''),
    date_trunc('second', doc_date) AS doc_date, date_trunc('second', due_date) AS due_date,
    doc_total, c_doc_total, open_balance, c_open_balance, oa, c_oa,
    date_trunc('second', post_gl_date) AS post_gl_date, nullif(customer_po, '') AS customer_po
FROM overdue_invoices
