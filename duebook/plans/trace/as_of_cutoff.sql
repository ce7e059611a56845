-- uses: trimmed_payments
FROM trimmed_payments
WHERE period_date <= TIMESTAMP '2025-06-30 12:00:00'
