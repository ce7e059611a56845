-- uses: reminder_contacts
SELECT * EXCLUDE (codes) FROM reminder_contacts WHERE list_contains(codes, 1)
