WITH essentials (source_table, doc_no, dated, amount) AS (
    SELECT 'ar_documents', doc_no, inv_date, doc_total FROM ar_documents
    UNION ALL SELECT 'payments', pay_doc_no, period_date, amount FROM payments
    UNION ALL SELECT 'check_lines', pay_doc_no, applied_at, amount FROM check_lines
    UNION ALL SELECT 'credits', doc_no, doc_date, doc_total FROM credits
    UNION ALL SELECT 'refunds', doc_no, doc_date, doc_total FROM refunds
)
SELECT
    source_table,
    CASE WHEN coalesce(trim(doc_no, ' '), '') = '' THEN 'no_key' WHEN dated IS NULL THEN 'no_date'
        WHEN amount IS NULL THEN 'no_amount' ELSE 'loaded' END AS outcome,
    count(*) AS row_count, count(DISTINCT nullif(trim(doc_no, ' '), '')) AS documents,
    coalesce(sum(amount), 0) AS amount_total
FROM essentials
GROUP BY 1, 2
