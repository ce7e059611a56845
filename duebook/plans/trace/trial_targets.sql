-- uses: customer_statements
SELECT customer_name, company_no, is_trial FROM customer_statements
