-- uses: trimmed_documents
SELECT acct_no, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM trimmed_documents
WHERE acct_no <> ''
GROUP BY acct_no
QUALIFY 500 * estimated_rows >= total_rows
