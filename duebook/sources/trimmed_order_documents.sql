SELECT trim(COLUMNS(*), ' ')
FROM order_documents
