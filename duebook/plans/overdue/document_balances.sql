-- Every document line with its balances after the payment postings up to the cut-off.
-- uses: trimmed_documents, trimmed_payments
SELECT
    d.*,
    p.posted,
    p.c_posted,
    (coalesce(d.doc_total, 0) - coalesce(p.posted, 0))::DECIMAL(38, 4) AS open_balance,
    (coalesce(d.c_doc_total, 0) - coalesce(p.c_posted, 0))::DECIMAL(38, 4) AS c_open_balance,
    d.inv_date <= TIMESTAMP '2025-06-30 12:00:00' AND d.doc_status IS NOT NULL
        AND (d.doc_status <> 11 OR d.updated_at > TIMESTAMP '2025-06-30 12:00:00') AS in_force
FROM trimmed_documents d, LATERAL (
    SELECT
        sum(if(doc_status = 11, orig_amount, amount)) AS posted,
        sum(if(doc_status = 11, c_orig_amount, c_amount)) AS c_posted
    FROM trimmed_payments
    WHERE pay_doc_no = d.doc_no AND pay_category = d.doc_category AND doc_status = d.doc_status
        AND period_date <= TIMESTAMP '2025-06-30 12:00:00'
) p
