-- uses: overdue_invoices
SELECT customer_name, sum(c_oa) AS total_overdue, count(invoice_no) AS invoice_count, min(due_date) AS oldest_due_date
FROM overdue_invoices
GROUP BY customer_name
