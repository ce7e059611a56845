-- uses: trimmed_documents
FROM trimmed_documents
