SELECT DISTINCT customer_name, coalesce(customer_name ILIKE '%affiliate%', true)::INT AS is_intercompany
FROM ar_documents
