-- uses: owed_lines
SELECT doc_no, line_no, invoice_no, doc_status, c_oa
FROM owed_lines
WHERE c_oa >= 1
