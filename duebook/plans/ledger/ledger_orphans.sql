-- uses: trimmed_documents, trimmed_payments, trimmed_headers, trimmed_credits
-- uses: trimmed_order_documents, customer_listings
WITH pointers (link_name, missing_key) AS (
    SELECT 'payment', pay_doc_no FROM trimmed_payments
    UNION ALL SELECT 'cheque', trim(pay_doc_no, ' ') FROM check_lines WHERE trim(doc_type, ' ') = 'AR'
    UNION ALL SELECT 'header', invoice_no FROM trimmed_documents WHERE doc_category = 'IV'
    UNION ALL SELECT 'credit', trim(credit_doc_no, ' ') FROM check_headers
    UNION ALL SELECT 'ticket', parent_doc_no FROM trimmed_documents WHERE parent_category = 'TK'
    UNION ALL SELECT 'account', acct_no FROM trimmed_documents
), targets (link_name, missing_key) AS (
    SELECT 'payment', doc_no FROM trimmed_documents
    UNION ALL SELECT 'cheque', doc_no FROM trimmed_headers
    UNION ALL SELECT 'header', invoice_no FROM trimmed_headers
    UNION ALL SELECT 'credit', doc_no FROM trimmed_credits
    UNION ALL SELECT 'ticket', doc_no FROM trimmed_order_documents WHERE doc_category = 'TK'
    UNION ALL SELECT 'account', acct_no FROM customer_listings
)
SELECT link_name, missing_key, count(*) AS row_count
FROM pointers ANTI JOIN targets USING (link_name, missing_key)
WHERE missing_key <> ''
GROUP BY ALL
