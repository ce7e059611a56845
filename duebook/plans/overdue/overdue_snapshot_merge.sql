-- uses: weekly_overdue_rows
WITH amounts AS (
    SELECT
        company_no, customer_name, invoice_no,
        sum(c_oa) FILTER (as_of_day = DATE '2025-06-23') AS old_amount,
        sum(c_oa) FILTER (as_of_day = DATE '2025-06-30') AS new_amount
    FROM weekly_overdue_rows
    WHERE as_of_day >= DATE '2025-06-23'
    GROUP BY ALL
)
SELECT
    company_no, customer_name, invoice_no,
    CASE
        WHEN old_amount = new_amount THEN 'unchanged'
        WHEN old_amount <> new_amount THEN 'changed'
        WHEN old_amount IS NULL THEN 'new'
        ELSE 'cleared'
    END AS change_type,
    old_amount, new_amount
FROM amounts
