-- uses: trimmed_documents
SELECT doc_no
FROM trimmed_documents
GROUP BY doc_no
HAVING count(*) = count(*) FILTER (doc_status <> 11)
