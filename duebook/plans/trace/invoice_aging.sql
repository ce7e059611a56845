-- uses: attach_aging
SELECT doc_no, line_no, invoice_no, doc_status, post_gl_date, oa, COLUMNS('^age_')
FROM attach_aging
WHERE item_type = 'invoice'
