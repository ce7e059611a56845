-- uses: customer_statements
SELECT
    s.customer_name, s.company_no,
    CASE WHEN max(status) = 'SUCCESS' THEN 'ALREADY_SENT' WHEN s.to_list = '' THEN 'SKIPPED_NO_EMAIL'
        WHEN count(status) > 0 THEN 'RETRY' ELSE 'SEND' END AS outcome,
    count(DISTINCT logged_at) AS earlier_attempts, s.to_list, s.invoice_count, s.total_amount
FROM customer_statements s
LEFT JOIN reminder_log l ON l.customer_name = s.customer_name AND l.company_no = s.company_no
    AND status IN ('SUCCESS', 'FAILED') AND starts_with(run_label, '2025-06-30 (prod ')
GROUP BY s.customer_name, s.company_no, s.to_list, s.invoice_count, s.total_amount
