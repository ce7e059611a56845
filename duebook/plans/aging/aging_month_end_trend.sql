-- The open items worked out afresh for each of twelve month ends.
-- uses: trimmed_documents, trimmed_payments, trimmed_headers, invoice_cheques, trimmed_credits
WITH cutoffs AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH
    )) - INTERVAL 1 SECOND AS as_of
), still_open AS (
    FROM trimmed_documents d JOIN cutoffs ON inv_date <= as_of
    WHERE doc_status IS NOT NULL AND (doc_status <> 11 OR updated_at > as_of) AND currency_state IN (0, 1)
        AND coalesce(if(currency_state = 0, doc_total, c_doc_total), 0) - 0.005 >= (
            SELECT coalesce(sum(CASE
                WHEN p.doc_status = 11 THEN if(d.currency_state = 0, orig_amount, c_orig_amount)
                ELSE if(d.currency_state = 0, amount, c_amount)
            END), 0)
            FROM trimmed_payments p
            WHERE pay_doc_no = d.doc_no AND pay_category = d.doc_category AND p.doc_status = d.doc_status
                AND period_date <= as_of
        )
), paid AS (
    SELECT as_of, o.invoice_no, sum(amount) AS paid
    FROM still_open o
    JOIN trimmed_headers h ON h.invoice_no = o.invoice_no
    JOIN invoice_cheques c ON c.doc_no = h.doc_no AND applied_at <= as_of
    GROUP BY ALL
), issued AS (
    FROM trimmed_credits JOIN cutoffs ON doc_date <= as_of
    WHERE doc_total < 0
), movements AS (
    SELECT c.*, r.doc_date AS change_date, r.doc_total AS moved
    FROM issued c
    JOIN refunds r ON trim(r.ledger, ' ') = 'AP' AND trim(r.acct_no, ' ') = c.acct_no AND trim(r.doc_no, ' ') = c.doc_no
        AND trim(r.line_no, ' ') = c.line_no AND trim(r.invoice_no, ' ') = c.invoice_no
    UNION ALL
    SELECT c.*, coalesce(check_date, updated_at), coalesce(applied, 0)
    FROM issued c
    LEFT JOIN check_headers h ON trim(h.acct_no, ' ') = c.acct_no AND trim(credit_doc_no, ' ') = c.doc_no
        AND trim(credit_line_no, ' ') = c.line_no
), history AS (
    SELECT
        *, row_number() OVER so_far AS seq, doc_total - void_total + sum(change) OVER so_far AS balance_after,
        if(change_date <= as_of, balance_after, balance_after - change) AS balance
    FROM (SELECT * EXCLUDE (updated_at, moved), sum(moved) AS change FROM movements GROUP BY ALL)
    WINDOW so_far AS (
        PARTITION BY as_of, acct_no, doc_no, line_no, invoice_no, doc_date
        ORDER BY change_date NULLS LAST, change DESC NULLS LAST,
            doc_total NULLS LAST, c_doc_total NULLS LAST, void_total NULLS LAST, c_void_total NULLS LAST
        ROWS UNBOUNDED PRECEDING
    )
), unused AS (
    SELECT as_of, invoice_no, line_no, round(balance, 2) AS oa
    FROM history
    WHERE if(change_date IS NULL, balance <> 0, acct_no || doc_no || line_no || invoice_no IS NOT NULL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY as_of, acct_no, doc_no, line_no, invoice_no, doc_date
        ORDER BY if(change_date > as_of, seq, NULL) NULLS LAST, change_date DESC NULLS LAST, seq
    )
), items AS (
    SELECT as_of, company_no, 'invoice' AS item_type, post_gl_date, doc_total,
        round(doc_total - coalesce(p.paid, 0), 2) AS owed
    FROM still_open LEFT JOIN paid p USING (as_of, invoice_no)
    UNION ALL
    SELECT as_of, company_no, 'credit', post_gl_date, doc_total, oa
    FROM unused JOIN trimmed_documents USING (invoice_no, line_no)
    WHERE doc_total < 0
)
SELECT
    as_of::DATE AS month_end, company_no, item_type, count(*) AS item_count, sum(owed) AS oa,
    sum(if(age BETWEEN 0 AND 30, owed, 0)) AS age_0_30,
    sum(if(age BETWEEN 31 AND 60, owed, 0)) AS age_31_60,
    sum(if(age BETWEEN 61 AND 90, owed, 0)) AS age_61_90,
    sum(if(age BETWEEN 91 AND 180, owed, 0)) AS age_91_180,
    sum(if(age BETWEEN 181 AND 360, owed, 0)) AS age_181_360,
    sum(if(age > 360, owed, 0)) AS age_over_360,
    sum(if(age >= 0, 0, owed)) AS unaged
FROM (SELECT *, as_of::DATE - post_gl_date::DATE AS age FROM items)
WHERE CASE sign(doc_total) WHEN 1 THEN owed >= 1 WHEN -1 THEN owed < 0 END
GROUP BY ALL
