-- uses: first_change_after, last_change_through
SELECT * EXCLUDE (rank), 'future' AS side, rank FROM first_change_after
UNION ALL
SELECT * EXCLUDE (rank), 'past', rank FROM last_change_through
