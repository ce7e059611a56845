-- uses: customer_statements
SELECT customer_name, company_no, reply_to FROM customer_statements
