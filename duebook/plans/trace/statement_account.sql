-- uses: overdue_invoices
SELECT
    customer_name, company_no, if(acct_no IS NULL, NULL, due_date) AS due_date,
    if(acct_no IS NULL, NULL, invoice_no) AS invoice_no, acct_no
FROM overdue_invoices o
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_name, company_no ORDER BY acct_no IS NULL, o.due_date, o.invoice_no NULLS FIRST, acct_no
)
