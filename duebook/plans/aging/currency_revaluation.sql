-- uses: trimmed_documents, open_invoices
WITH rates AS (
    SELECT currency, doc_date::DATE AS rate_day, sum(c_doc_total) / sum(doc_total) AS closing_rate
    FROM trimmed_documents
    WHERE currency_state = 1 AND doc_total >= 1 AND c_doc_total >= 1 AND doc_date <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY 1, 2
    QUALIFY rate_day = max(rate_day) OVER (PARTITION BY currency)
), positions AS (
    SELECT company_no, currency, count(*) AS open_rows, sum(c_open_balance) AS foreign_balance,
        sum(open_balance) AS book_value
    FROM open_invoices
    WHERE currency_state = 1
    GROUP BY ALL
)
SELECT positions.*, rate_day, closing_rate, foreign_balance / closing_rate AS current_value
FROM positions LEFT JOIN rates USING (currency)
