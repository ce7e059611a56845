-- uses: reminder_contacts
SELECT * EXCLUDE (codes) FROM reminder_contacts WHERE list_has_any(codes, generate_series(10, 19))
