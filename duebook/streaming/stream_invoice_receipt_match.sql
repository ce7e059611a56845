-- uses: trimmed_documents, invoice_receipts
SELECT DISTINCT doc_no, inv_date, applied_at, amount, (applied_day - inv_date::DATE)::INT AS days_to_receipt
FROM trimmed_documents JOIN invoice_receipts USING (doc_no)
WHERE doc_category = 'IV' AND applied_at BETWEEN inv_date AND inv_date + INTERVAL 720 HOUR
