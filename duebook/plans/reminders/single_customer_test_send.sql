-- uses: statement_groups
SELECT
    customer_name, company_no, 'Accounts Receivable Department <' || reply_to || '>' AS from_header,
    'test@example.org' AS to_list, 'audit@example.org' AS cc_list, reply_to,
    '[REMINDER] Outstanding Invoices - ' || customer_name AS subject, invoice_count, total_amount, max_days_overdue
FROM (
    SELECT *, 'ar' || if(company_no BETWEEN 1 AND 8, company_no::VARCHAR, '') || '@example.org' AS reply_to
    FROM statement_groups
)
WHERE customer_name = 'Quorvanth Airways'
