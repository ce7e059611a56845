-- uses: credit_changes
SELECT *, CASE change_date > TIMESTAMP '2025-06-30 12:00:00' WHEN true THEN 'future' WHEN false THEN 'past' END AS side
FROM credit_changes
