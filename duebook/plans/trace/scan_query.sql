-- uses: trimmed_documents
SELECT company_no, doc_category, doc_status, count(*) AS line_count
FROM trimmed_documents
WHERE inv_date <= TIMESTAMP '2025-06-30 12:00:00'
GROUP BY ALL
