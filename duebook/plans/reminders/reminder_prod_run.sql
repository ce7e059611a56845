-- uses: messages_by_mode
SELECT * EXCLUDE (run_mode) FROM messages_by_mode WHERE run_mode = 'prod'
