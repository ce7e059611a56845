-- uses: customer_statements, account_email_lists
WITH granted AS (
    SELECT unnest(['ar'] || ['ar' || n FOR n IN range(1, 9)] || ['desk' || n FOR n IN range(1, 7)]) || '@example.org'
        AS mailbox, true AS is_granted
), used AS (
    SELECT lower(from_address) AS mailbox, coalesce(from_list, '') = '' AS is_fallback, invoice_count, total_amount
    FROM customer_statements s LEFT JOIN account_email_lists USING (acct_no)
    WHERE s.to_list <> ''
)
SELECT
    mailbox,
    CASE WHEN count(is_granted) = 0 THEN 'not_granted' WHEN count(is_fallback) = 0 THEN 'unused' ELSE 'granted' END
        AS finding,
    count(is_fallback) AS messages, count(*) FILTER (is_fallback) AS fallback_messages,
    coalesce(sum(invoice_count), 0)::BIGINT AS invoice_count, coalesce(sum(total_amount), 0) AS total_amount
FROM granted FULL JOIN used USING (mailbox)
GROUP BY mailbox
