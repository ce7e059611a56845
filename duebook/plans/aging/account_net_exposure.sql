-- uses: open_items
SELECT
    company_no, acct_no,
    sum(greatest(oa, 0)) AS invoice_amount,
    sum(if(due_date::DATE < DATE '2025-06-30', greatest(oa, 0), 0)) AS past_due_amount,
    sum(least(oa, 0)) AS credit_amount,
    invoice_amount + credit_amount AS net_amount,
    past_due_amount > 0 AND past_due_amount + credit_amount < 1 AS is_covered,
    (DATE '2025-06-30' - min(due_date::DATE) FILTER (oa > 0 AND due_date::DATE < DATE '2025-06-30'))::INT
        AS max_days_overdue
FROM open_items
GROUP BY company_no, acct_no
