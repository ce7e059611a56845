-- uses: credit_movement_sums
SELECT * EXCLUDE (origin) FROM credit_movement_sums WHERE origin = 'cheque'
