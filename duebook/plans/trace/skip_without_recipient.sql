-- uses: reminder_dry_run
SELECT customer_name, company_no, replace(status, 'DRY_RUN', 'QUEUED') AS status, error_message FROM reminder_dry_run
