-- uses: days_overdue
SELECT * EXCLUDE (days_overdue)
FROM days_overdue d
WHERE d.days_overdue > 0
