-- uses: open_items
SELECT doc_no, line_no, invoice_no, doc_status, post_gl_date, oa, COLUMNS('^age_')
FROM open_items
WHERE item_type = 'credit'
