-- uses: owed_lines
SELECT doc_no, line_no, invoice_no, doc_status, company_no, acct_no, due_date, open_balance, oa
FROM owed_lines
