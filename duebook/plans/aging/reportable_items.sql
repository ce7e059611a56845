-- uses: open_items, unshipped_invoices
FROM open_items ANTI JOIN unshipped_invoices USING (invoice_no)
WHERE customer_name NOT ILIKE '%affiliate%'
