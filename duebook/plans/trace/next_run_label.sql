-- uses: next_run_labels
FROM next_run_labels WHERE run_day = DATE '2025-06-30' AND run_mode = 'dry-run'
