SELECT DISTINCT (dense_rank() OVER (ORDER BY customer_name))::INT AS name_rank, customer_name
FROM ar_documents
WHERE customer_name IS NOT NULL
QUALIFY name_rank <= 15
