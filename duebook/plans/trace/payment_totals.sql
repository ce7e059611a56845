-- uses: stored_query_payment_totals
SELECT
    pay_doc_no AS doc_no, pay_category AS doc_category, doc_status,
    live_amount + void_amount AS posted, c_live_amount + c_void_amount AS c_posted
FROM stored_query_payment_totals
WHERE COLUMNS(*) IS NOT NULL
