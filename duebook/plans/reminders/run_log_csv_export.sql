SELECT * REPLACE (
    date_trunc('second', logged_at) AS logged_at, coalesce(customer_name, '') AS customer_name,
    coalesce(to_list, '') AS to_list, coalesce(cc_list, '') AS cc_list,
    coalesce(saved_file, '') AS saved_file, coalesce(error_message, '') AS error_message
)
FROM reminder_log
