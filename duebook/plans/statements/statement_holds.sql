-- uses: overdue_invoices, statement_groups
WITH held AS (
    SELECT customer_name, company_no, count(DISTINCT acct_no) AS account_count,
        count(DISTINCT currency) AS currency_count
    FROM overdue_invoices
    GROUP BY ALL
    HAVING account_count > 1 OR currency_count > 1
)
SELECT
    customer_name, company_no, o.acct_no, currency, count(*) AS invoice_count, sum(c_oa) AS open_amount,
    account_count, currency_count, coalesce(o.acct_no = s.acct_no, false) AS is_addressed
FROM overdue_invoices o
JOIN held USING (customer_name, company_no)
JOIN statement_groups s USING (customer_name, company_no)
GROUP BY ALL
