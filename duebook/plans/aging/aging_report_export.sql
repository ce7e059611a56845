-- uses: aging_report
SELECT * REPLACE (
    coalesce(sub_code, '') AS sub_code, coalesce(sales_region, '') AS sales_region, coalesce(acct_no, '') AS acct_no,
    coalesce(invoice_no, '') AS invoice_no, coalesce(status, '') AS status,
    coalesce(sales_order_no, '') AS sales_order_no, coalesce(salesperson, '') AS salesperson,
    coalesce(customer_po, '') AS customer_po, date_trunc('second', doc_date) AS doc_date,
    date_trunc('second', due_date) AS due_date, date_trunc('second', post_gl_date) AS post_gl_date
)
FROM aging_report
