-- uses: trial_list
WITH matches AS (
    SELECT DISTINCT * FROM reminder_log SEMI JOIN trial_list USING (customer_name, company_no)
)
SELECT
    run_label, 4::BIGINT AS configured_targets, count(status) AS matched_statements,
    coalesce(sum(invoice_count), 0)::BIGINT AS matched_invoices,
    count(*) FILTER (status IN ('SUCCESS', 'DRY_RUN')) AS would_send,
    count(*) FILTER (status = 'FAILED') AS would_fail,
    count(*) FILTER (status = 'SKIPPED_NO_EMAIL') AS skipped,
    4 - count(DISTINCT customer_name) AS missing_targets
FROM (SELECT DISTINCT run_label FROM reminder_log WHERE contains(run_label, '(dry-run '))
LEFT JOIN matches USING (run_label)
GROUP BY run_label
