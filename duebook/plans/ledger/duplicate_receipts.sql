-- uses: invoice_receipts
SELECT
    doc_no, amount, (row_number() OVER in_time)::INT AS occurrence, applied_at,
    lag(applied_at) OVER in_time AS previous_at,
    if(previous_at = applied_at, 'posted_twice', 'paid_twice') AS finding
FROM invoice_receipts
WHERE doc_no IS NOT NULL AND amount > 0
WINDOW in_time AS (PARTITION BY doc_no, amount ORDER BY applied_at)
QUALIFY previous_at >= applied_at - INTERVAL 168 HOUR
