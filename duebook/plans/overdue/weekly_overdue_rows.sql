-- The overdue list worked out afresh for each of 26 Mondays.
-- uses: trimmed_documents, trimmed_payments, trimmed_headers, invoice_cheques, unvoided_documents
WITH dated AS (
    SELECT *, unnest(generate_series(
        TIMESTAMP '2025-01-06 12:00:00', TIMESTAMP '2025-06-30 12:00:00', INTERVAL 7 DAY
    )) AS as_of
    FROM trimmed_documents
), still_open AS (
    FROM dated d
    WHERE inv_date <= as_of AND doc_status IS NOT NULL AND (doc_status <> 11 OR updated_at > as_of)
        AND currency_state IN (0, 1)
        AND coalesce(if(currency_state = 0, doc_total, c_doc_total), 0) > (
            SELECT coalesce(sum(CASE
                WHEN p.doc_status = 11 THEN if(d.currency_state = 0, orig_amount, c_orig_amount)
                ELSE if(d.currency_state = 0, amount, c_amount)
            END), 0)
            FROM trimmed_payments p
            WHERE pay_doc_no = d.doc_no AND pay_category = d.doc_category AND p.doc_status = d.doc_status
                AND period_date <= d.as_of
        )
), paid AS (
    SELECT as_of, o.invoice_no, sum(amount) AS paid, sum(c_amount) AS c_paid
    FROM still_open o
    JOIN trimmed_headers h ON h.invoice_no = o.invoice_no
    JOIN invoice_cheques c ON c.doc_no = h.doc_no AND applied_at <= as_of
    GROUP BY ALL
)
SELECT
    o.as_of::DATE AS as_of_day, o.company_no, customer_name, o.invoice_no, due_date,
    round(doc_total - coalesce(p.paid, 0), 2) AS oa,
    round(c_doc_total - coalesce(p.c_paid, 0), 2) AS c_oa
FROM still_open o
JOIN unvoided_documents u ON u.doc_no = o.doc_no
LEFT JOIN paid p ON p.as_of = o.as_of AND p.invoice_no = o.invoice_no
LEFT JOIN trimmed_headers h ON h.invoice_no = o.invoice_no
WHERE c_oa >= 1 AND due_date::DATE < as_of_day AND o.company_no NOT IN (3, 7) AND customer_name NOT ILIKE '%affiliate%'
