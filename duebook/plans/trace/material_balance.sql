-- uses: open_items
SELECT item_type, doc_no, line_no, invoice_no, doc_status, doc_total, oa
FROM open_items
