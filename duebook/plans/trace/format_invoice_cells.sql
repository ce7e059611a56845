-- uses: overdue_invoices
SELECT
    customer_name, company_no, invoice_no, due_date,
    coalesce(customer_po, '') AS po_text,
    coalesce(invoice_no, '') AS invoice_text,
    coalesce(strftime(doc_date, '%m/%d/%Y'), '') AS date_text,
    coalesce(format('{:,.2f}', c_doc_total), '') AS total_text,
    format('{:,.2f}', c_oa) AS open_text,
    coalesce(currency, '') AS currency_text,
    strftime(due_date, '%m/%d/%Y') AS due_text,
    (DATE '2025-06-30' - due_date::DATE)::VARCHAR AS days_text
FROM overdue_invoices
