-- The first spelling of each address of each account and role.
-- uses: contact_pieces
SELECT account AS acct_no, role, address, contact_id, piece_no
FROM contact_pieces
JOIN (VALUES ('to', 'SA1[0-9]'), ('cc', 'SA[2-9][0-9]|SA01'), ('from', 'SA01')) roles (role, pattern)
    ON regexp_matches(upper(role_code), pattern)
WHERE trim(division, ' ') = 'AVA' AND trim(department, ' ') = '320' AND account <> ''
QUALIFY row_number() OVER (PARTITION BY account, role, lower(address) ORDER BY contact_id, piece_no) = 1
