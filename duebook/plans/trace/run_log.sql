-- uses: reminder_dry_run
SELECT * REPLACE ('preview' AS run_label, replace(status, 'DRY_RUN', 'QUEUED') AS status, '' AS saved_file)
FROM reminder_dry_run
