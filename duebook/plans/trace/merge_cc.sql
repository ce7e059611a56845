-- uses: customer_statements
SELECT customer_name, company_no, contact_cc, cc_list AS cc FROM customer_statements
