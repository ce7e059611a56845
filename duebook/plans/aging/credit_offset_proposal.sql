-- uses: open_items
WITH documents AS (
    SELECT company_no, acct_no, doc_no, sum(oa) AS oa, min(doc_date) AS doc_date
    FROM open_items
    WHERE company_no IS NOT NULL AND acct_no IS NOT NULL AND doc_no IS NOT NULL AND doc_date IS NOT NULL
    GROUP BY ALL
), stretches AS (
    SELECT
        *, sum(abs(oa)) OVER (PARTITION BY company_no, acct_no, sign(oa) ORDER BY doc_date, doc_no) AS ends_at,
        ends_at - abs(oa) AS starts_at
    FROM documents
)
SELECT
    company_no, acct_no, c.doc_no AS credit_doc_no, d.doc_no AS debt_doc_no,
    least(c.ends_at, d.ends_at) - greatest(c.starts_at, d.starts_at) AS applied,
    greatest(c.ends_at - d.ends_at, 0) AS credit_left,
    greatest(d.ends_at - c.ends_at, 0) AS debt_left
FROM stretches c JOIN stretches d USING (company_no, acct_no)
WHERE c.oa < 0 AND d.oa > 0 AND applied > 0
