-- uses: overdue_invoices
SELECT customer_name, due_date, invoice_no, c_oa
FROM overdue_invoices
ORDER BY customer_name, due_date, invoice_no NULLS FIRST
