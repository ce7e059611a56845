-- uses: reminder_dry_run
FROM reminder_dry_run
