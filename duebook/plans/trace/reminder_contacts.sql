SELECT contact_id, acct_no, email, regexp_extract_all(upper(role_code), 'SA([0-9]{2})', 1)::INT[] AS codes
FROM contacts
WHERE trim(division, ' ') = 'AVA' AND trim(department, ' ') = '320' AND trim(email, ' ') <> ''
