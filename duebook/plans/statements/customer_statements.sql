-- uses: statement_groups, account_email_lists, trial_list
WITH addressed AS (
    SELECT *, 'ar' || if(company_no BETWEEN 1 AND 8, company_no::VARCHAR, '') || '@example.org' AS reply_to
    FROM statement_groups LEFT JOIN account_email_lists USING (acct_no)
)
SELECT
    customer_name, company_no, acct_no, invoice_count, total_amount,
    coalesce(s.to_list, '') AS to_list,
    coalesce(s.cc_list, '') AS contact_cc,
    array_to_string(
        ['audit@example.org'] || [a FOR a IN split(contact_cc, ', ') IF lower(a) NOT IN ('', 'audit@example.org')], ', '
    ) AS cc_list,
    coalesce(nullif(split_part(from_list, ', ', 1), ''), reply_to) AS from_address,
    reply_to,
    EXISTS (FROM trial_list t WHERE t.customer_name = s.customer_name AND t.company_no = s.company_no) AS is_trial
FROM addressed s
