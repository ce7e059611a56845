-- uses: open_items
WITH documents AS (
    SELECT
        company_no, doc_no, sum(oa) AS open_amount,
        sum(sum(oa)) OVER (PARTITION BY company_no) AS company_total,
        sum(sum(oa)) OVER (PARTITION BY company_no ORDER BY doc_no) AS ends_at
    FROM open_items
    WHERE oa > 0 AND company_no IS NOT NULL AND doc_no IS NOT NULL
    GROUP BY company_no, doc_no
)
SELECT company_no, doc_no, open_amount, company_total, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 100, 2))::INT AS percent_along FROM documents)
WHERE percent_along * company_total > 100 * (ends_at - open_amount) AND percent_along * company_total <= 100 * ends_at
GROUP BY ALL
