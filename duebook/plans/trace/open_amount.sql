-- uses: owed_lines
SELECT doc_no, line_no, invoice_no, doc_status, doc_total, c_doc_total, oa, c_oa
FROM owed_lines
