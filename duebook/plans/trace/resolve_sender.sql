-- uses: customer_statements
SELECT customer_name, company_no, reply_to, from_address FROM customer_statements
