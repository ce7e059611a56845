-- uses: reminder_test_run
SELECT customer_name, company_no, to_list, cc_list FROM reminder_test_run
