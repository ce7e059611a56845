-- uses: overdue_invoices, account_email_lists
WITH known AS (
    SELECT DISTINCT regexp_replace(acct_no, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS account FROM contacts
)
SELECT
    acct_no,
    CASE WHEN account IS NULL THEN 'no_contacts' WHEN coalesce(to_list, '') = '' THEN 'no_addressee'
        WHEN from_list = '' THEN 'no_sender' END AS gap,
    count(*) AS invoice_count, coalesce(sum(oa), 0) AS overdue_amount, min(due_date) AS oldest_due_date
FROM overdue_invoices
LEFT JOIN account_email_lists USING (acct_no)
LEFT JOIN known ON account = acct_no
WHERE acct_no <> '' AND gap IS NOT NULL
GROUP BY 1, 2
