-- uses: open_invoices
SELECT doc_no, line_no, invoice_no, doc_status, due_date, (DATE '2025-06-30' - due_date::DATE)::INT AS days_overdue
FROM open_invoices
