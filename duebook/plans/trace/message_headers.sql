-- uses: reminder_prod_run
SELECT customer_name, company_no, from_header, to_list, cc_list, recipients, reply_to, subject
FROM reminder_prod_run
WHERE status = 'QUEUED'
