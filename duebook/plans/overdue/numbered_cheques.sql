-- Each cheque line up to the cut-off, once per header of the document that it pays.
-- uses: trimmed_headers, invoice_cheques
SELECT doc_no, invoice_no, amount, c_amount
FROM trimmed_headers JOIN invoice_cheques USING (doc_no)
WHERE applied_at <= TIMESTAMP '2025-06-30 12:00:00'
