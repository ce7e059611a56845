-- uses: overdue_customers
SELECT (row_number() OVER (ORDER BY customer_name))::INT AS name_rank, customer_name
FROM overdue_customers
QUALIFY name_rank <= 15
