SELECT
    period_date::DATE AS period_day,
    count(*) FILTER (doc_status <> 11) AS postings,
    coalesce(sum(amount) FILTER (doc_status <> 11), 0) AS amount,
    count(*) FILTER (doc_status = 11) AS void_postings,
    coalesce(sum(orig_amount) FILTER (doc_status = 11), 0) AS void_amount,
    count(*) - count(doc_status) AS unknown_postings
FROM (SELECT DISTINCT * FROM payments WHERE period_date IS NOT NULL)
GROUP BY 1
