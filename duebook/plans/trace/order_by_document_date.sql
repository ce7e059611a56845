-- uses: reportable_items
SELECT customer_name, doc_date, invoice_no, oa
FROM reportable_items
ORDER BY customer_name, doc_date NULLS FIRST, invoice_no NULLS FIRST
