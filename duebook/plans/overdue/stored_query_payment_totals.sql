-- uses: trimmed_payments
SELECT
    pay_doc_no, pay_category, doc_status,
    coalesce(if(doc_status <> 11, sum(amount), 0), 0) AS live_amount,
    coalesce(if(doc_status <> 11, sum(c_amount), 0), 0) AS c_live_amount,
    coalesce(if(doc_status = 11, sum(orig_amount), 0), 0) AS void_amount,
    coalesce(if(doc_status = 11, sum(c_orig_amount), 0), 0) AS c_void_amount
FROM trimmed_payments
WHERE period_date <= TIMESTAMP '2025-06-30 12:00:00'
GROUP BY pay_doc_no, pay_category, doc_status
