-- uses: trimmed_documents, trimmed_order_documents
SELECT d.doc_no, line_no, invoice_no, doc_status, so.sales_order_no
FROM trimmed_documents d
LEFT JOIN trimmed_order_documents tk
    ON tk.doc_category = 'TK' AND tk.doc_category = d.parent_category AND tk.doc_no = d.parent_doc_no
LEFT JOIN trimmed_order_documents so
    ON so.doc_category = 'SO' AND so.doc_category = tk.parent_category AND so.doc_no = tk.parent_doc_no
