-- uses: invoice_cheques
SELECT c.doc_no, trim(invoice_no, ' ') AS invoice_no, coalesce(sum(amount), 0) AS amount,
    coalesce(sum(c_amount), 0) AS c_amount
FROM invoice_headers h JOIN invoice_cheques c ON c.doc_no = trim(h.doc_no, ' ')
WHERE applied_at <= TIMESTAMP '2025-06-30 12:00:00'
GROUP BY h.doc_no, h.invoice_no, c.doc_no
