-- uses: trimmed_credits
FROM trimmed_credits
WHERE doc_total < 0 AND doc_date <= TIMESTAMP '2025-06-30 12:00:00'
