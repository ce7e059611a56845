-- uses: statement_groups, account_email_lists
SELECT
    customer_name, company_no, acct_no,
    coalesce(to_list, '') AS contact_to, coalesce(cc_list, '') AS contact_cc, coalesce(from_list, '') AS contact_from
FROM statement_groups LEFT JOIN account_email_lists USING (acct_no)
