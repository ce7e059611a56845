-- uses: trimmed_documents
SELECT DISTINCT ON (doc_no, line_no)
    doc_no, line_no, updated_at, doc_status, doc_total, due_date, company_no, acct_no, invoice_no
FROM trimmed_documents
WHERE doc_no IS NOT NULL AND line_no IS NOT NULL
ORDER BY ALL DESC NULLS LAST
