-- uses: run_log
SELECT * REPLACE (invoice_count::INT AS invoice_count, total_amount::DECIMAL(19, 2) AS total_amount)
FROM run_log
