-- uses: open_invoices, numbered_cheques
SELECT invoice_no, coalesce(sum(amount), 0) AS paid, coalesce(sum(c_amount), 0) AS c_paid
FROM open_invoices LEFT JOIN numbered_cheques USING (invoice_no)
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
