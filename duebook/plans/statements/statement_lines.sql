-- uses: render_invoice_rows
SELECT
    customer_name, company_no,
    (row_number() OVER (
        PARTITION BY customer_name, company_no
        ORDER BY due_date, invoice_no NULLS FIRST,
            po_text, invoice_text, date_text, total_text, open_text, currency_text, due_text, days_text
    ))::INT AS line_pos,
    po_text, invoice_text, date_text, total_text, open_text, currency_text, due_text, days_text, row_html
FROM render_invoice_rows
