-- uses: trimmed_documents
SELECT DISTINCT acct_no, sub_code, concat(sub_code, acct_no) AS customer_key
FROM trimmed_documents
