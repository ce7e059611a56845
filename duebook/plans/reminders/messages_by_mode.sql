-- What a run on the day of the cut-off makes of each statement, in each mode that queues messages.
-- uses: customer_statements, next_run_labels
WITH routed AS (
    SELECT
        *,
        to_list <> '' AS queued,
        CASE WHEN NOT queued THEN '' WHEN run_mode = 'test' THEN 'test@example.org'
            WHEN run_mode = 'trial-safe' THEN 'safe@example.org' ELSE to_list END AS routed_to,
        CASE WHEN NOT queued THEN contact_cc WHEN run_mode = 'test' THEN 'audit@example.org'
            WHEN run_mode = 'trial-safe' THEN 'audit@example.org, safecc@example.org' ELSE cc_list END AS routed_cc
    FROM customer_statements
    JOIN next_run_labels ON run_mode IN ('test', 'prod') OR (run_mode IN ('trial', 'trial-safe') AND is_trial)
    WHERE run_day = DATE '2025-06-30'
)
SELECT
    run_mode, run_label, customer_name, company_no, if(is_trial, 'Y', 'N') AS trial,
    if(queued, 'QUEUED', 'SKIPPED_NO_EMAIL') AS status,
    if(queued, sha256(run_label || sha256(company_no || ':' || customer_name)), NULL) AS message_id,
    if(queued, 'Accounts Receivable Department <' || from_address || '>', NULL) AS from_header,
    routed_to AS to_list, routed_cc AS cc_list,
    if(queued, routed_to || ', ' || routed_cc, NULL) AS recipients,
    if(queued, reply_to, NULL) AS reply_to,
    if(queued, '[REMINDER] Outstanding Invoices - ' || customer_name, NULL) AS subject,
    invoice_count, total_amount
FROM routed
