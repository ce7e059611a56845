-- uses: statement_groups
SELECT customer_name, company_no, invoice_count, total_amount FROM statement_groups
