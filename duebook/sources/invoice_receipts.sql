-- uses: invoice_cheques
SELECT doc_no, amount, applied_at, applied_at::DATE AS applied_day
FROM invoice_cheques
WHERE amount IS NOT NULL AND applied_at IS NOT NULL
