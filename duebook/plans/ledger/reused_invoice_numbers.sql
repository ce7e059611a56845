-- uses: trimmed_headers, invoice_cheques
WITH reused AS (
    SELECT
        invoice_no, count(DISTINCT doc_no) AS documents, string_agg(DISTINCT doc_no, ',' ORDER BY doc_no) AS doc_list,
        count(DISTINCT company_no) AS companies
    FROM trimmed_headers
    WHERE invoice_no <> ''
    GROUP BY invoice_no
    HAVING documents > 1
), paid AS (
    SELECT invoice_no, sum(amount) AS amount
    FROM (SELECT DISTINCT invoice_no, doc_no FROM trimmed_headers) JOIN invoice_cheques USING (doc_no)
    GROUP BY invoice_no
)
SELECT reused.*, coalesce(amount, 0) AS cheque_amount
FROM reused LEFT JOIN paid USING (invoice_no)
