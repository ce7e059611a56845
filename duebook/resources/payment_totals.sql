-- Live and void payment totals per document, in Spark SQL.
-- The ledger tables are available by name, with trimmed keys and codes. :as_of is the cut-off.
SELECT
    pay_doc_no,
    pay_category,
    doc_status,
    CAST(coalesce(sum(amount) FILTER (WHERE doc_status <> 11), 0) AS DECIMAL(38, 4)) AS live_amount,
    CAST(coalesce(sum(c_amount) FILTER (WHERE doc_status <> 11), 0) AS DECIMAL(38, 4)) AS c_live_amount,
    CAST(coalesce(sum(orig_amount) FILTER (WHERE doc_status = 11), 0) AS DECIMAL(38, 4)) AS void_amount,
    CAST(coalesce(sum(c_orig_amount) FILTER (WHERE doc_status = 11), 0) AS DECIMAL(38, 4)) AS c_void_amount
FROM payments
WHERE period_date <= :as_of
GROUP BY pay_doc_no, pay_category, doc_status
