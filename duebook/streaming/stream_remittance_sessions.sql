-- uses: trimmed_documents, invoice_receipts
WITH owned AS (
    SELECT *, lag(applied_at) OVER (PARTITION BY acct_no ORDER BY applied_at) AS previous_at
    FROM invoice_receipts
    JOIN (SELECT doc_no, min(acct_no) AS acct_no FROM trimmed_documents WHERE acct_no <> '' GROUP BY doc_no)
        USING (doc_no)
), started AS (
    SELECT *, max(if(previous_at >= applied_at - INTERVAL 2 HOUR, NULL, applied_at))
        OVER (PARTITION BY acct_no ORDER BY applied_at) AS started_at
    FROM owned
)
SELECT
    acct_no, started_at, max(applied_at) AS ended_at, count(*) AS receipts, count(DISTINCT doc_no) AS documents,
    sum(amount) AS amount
FROM started
GROUP BY acct_no, started_at
