-- uses: overdue_invoices
WITH debtors AS (
    SELECT company_no, customer_name, sum(oa) AS overdue_amount, count(*) AS invoice_count
    FROM overdue_invoices
    GROUP BY ALL
    HAVING overdue_amount > 0
)
SELECT
    company_no, (row_number() OVER ranking)::INT AS debtor_rank, customer_name, overdue_amount, invoice_count,
    overdue_amount / sum(overdue_amount) OVER (PARTITION BY company_no) AS company_share,
    sum(overdue_amount) OVER ranking / sum(overdue_amount) OVER (PARTITION BY company_no) AS cumulative_share
FROM debtors
WINDOW ranking AS (PARTITION BY company_no ORDER BY overdue_amount DESC, customer_name)
QUALIFY debtor_rank <= 20
