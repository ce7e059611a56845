SELECT trim(doc_no, ' ') AS doc_no, max(trim(customer_po, ' ')) AS customer_po
FROM invoice_orders
GROUP BY 1
