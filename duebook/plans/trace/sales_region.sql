-- uses: trimmed_documents, customer_listings
SELECT doc_no, line_no, invoice_no, doc_status, sales_region
FROM trimmed_documents LEFT JOIN customer_listings USING (acct_no, sub_code)
