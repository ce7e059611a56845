-- uses: customer_statements, statement_file_name, next_run_labels
SELECT
    run_label, TIMESTAMP '2025-06-30 12:00:00' AS logged_at, customer_name, company_no, if(is_trial, 'Y', 'N') AS trial,
    to_list,
    if(to_list = '', contact_cc, cc_list) AS cc_list,
    if(to_list = '', 'SKIPPED_NO_EMAIL', 'DRY_RUN') AS status,
    invoice_count, total_amount,
    if(to_list = '', '', concat_ws(
        '/', 'archive/run_label=' || run_label, sha256(run_label || sha256(company_no || ':' || customer_name)), file_name
    )) AS saved_file,
    if(to_list = '', 'No addressee for account ' || coalesce(acct_no, '(none)'), '') AS error_message
FROM customer_statements
JOIN statement_file_name USING (customer_name, company_no)
JOIN next_run_labels ON run_day = DATE '2025-06-30' AND run_mode = 'dry-run'
