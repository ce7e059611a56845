-- uses: reportable_items, trimmed_headers, customer_listings, trimmed_order_documents
SELECT
    TIMESTAMP '2025-06-30 12:00:00' AS as_of,
    i.company_no, i.sub_code, concat(i.sub_code, i.acct_no) AS customer_key, customer_name, sales_region, i.acct_no,
    i.invoice_no,
    CASE i.doc_status WHEN 1 THEN 'Pending' WHEN 11 THEN 'Void' WHEN 13 THEN 'Posted(GL)' WHEN 21 THEN 'Invoice(A/R)'
        ELSE i.doc_status::VARCHAR END AS status,
    so.sales_order_no, salesperson, doc_date, due_date, doc_total, oa,
    age_0_30, age_31_60, age_61_90, age_91_180, age_181_360, age_over_360,
    post_gl_date, 0 AS is_intercompany, 0 AS is_not_shipped, trim(po.customer_po, ' ') AS customer_po
FROM reportable_items i
LEFT JOIN trimmed_headers h ON h.invoice_no = i.invoice_no
LEFT JOIN invoice_orders po ON trim(po.doc_no, ' ') = h.doc_no
LEFT JOIN customer_listings c ON c.acct_no = i.acct_no AND c.sub_code = i.sub_code
LEFT JOIN trimmed_order_documents tk
    ON tk.doc_category = 'TK' AND tk.doc_category = i.parent_category AND tk.doc_no = i.parent_doc_no
LEFT JOIN trimmed_order_documents so
    ON so.doc_category = 'SO' AND so.doc_category = tk.parent_category AND so.doc_no = tk.parent_doc_no
WHERE h.doc_status IS DISTINCT FROM 11
