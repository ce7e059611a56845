-- uses: open_items, unshipped_invoices, trimmed_headers
WITH flagged AS (
    SELECT
        company_no,
        coalesce(customer_name ILIKE '%affiliate%', true)::INT AS is_intercompany,
        EXISTS (FROM unshipped_invoices u WHERE u.invoice_no = i.invoice_no)::INT AS is_not_shipped,
        (
            SELECT count(*) > 0 AND count(*) = count(*) FILTER (h.doc_status = 11)
            FROM trimmed_headers h
            WHERE h.invoice_no = i.invoice_no
        )::INT AS is_void,
        oa
    FROM open_items i
)
SELECT * EXCLUDE (oa), count(*) AS item_count, sum(oa) AS open_amount
FROM flagged
GROUP BY ALL
