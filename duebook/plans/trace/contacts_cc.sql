-- uses: reminder_contacts
SELECT * EXCLUDE (codes) FROM reminder_contacts WHERE list_has_any(codes, [1] || generate_series(20, 99))
