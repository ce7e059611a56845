WITH deliveries AS (
    SELECT *, lower(trim(unnest(split(to_list, ',')), ' ')) AS address
    FROM reminder_log
    WHERE status = 'SUCCESS' AND (contains(run_label, '(prod ') OR contains(run_label, '(trial '))
)
SELECT
    address, logged_at::DATE AS sent_day,
    count(DISTINCT (run_label, customer_name, company_no, logged_at)) AS messages,
    count(DISTINCT (customer_name, company_no)) AS statements,
    messages - statements AS repeats
FROM deliveries
WHERE address <> ''
GROUP BY 1, 2
HAVING messages >= 2
