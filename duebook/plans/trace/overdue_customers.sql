-- uses: overdue_invoices
SELECT DISTINCT customer_name
FROM overdue_invoices
