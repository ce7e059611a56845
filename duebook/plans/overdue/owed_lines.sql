-- uses: open_invoices, applied_totals
SELECT
    o.*,
    round(doc_total - coalesce(paid, 0), 2)::DECIMAL(38, 2) AS oa,
    round(c_doc_total - coalesce(c_paid, 0), 2)::DECIMAL(38, 2) AS c_oa
FROM open_invoices o LEFT JOIN applied_totals USING (invoice_no)
