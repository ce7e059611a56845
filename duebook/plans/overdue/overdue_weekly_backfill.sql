-- uses: weekly_overdue_rows
SELECT
    as_of_day, company_no, count(*) AS invoice_rows, count(DISTINCT customer_name) AS customers,
    coalesce(sum(oa), 0) AS total_oa, sum(c_oa) AS total_c_oa, max(as_of_day - due_date::DATE)::INT AS max_days_overdue
FROM weekly_overdue_rows
GROUP BY as_of_day, company_no
