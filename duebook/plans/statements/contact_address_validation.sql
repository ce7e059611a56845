-- uses: contact_pieces
SELECT
    contact_id, piece_no, acct_no, address,
    CASE
        WHEN regexp_matches(address, '[\pZ\t-\r\x{85}]') THEN 'white_space'
        WHEN len(split(address, '@')) <> 2 THEN 'at_sign'
        WHEN split_part(address, '@', 1) = '' THEN 'no_mailbox'
        WHEN NOT regexp_full_match(split_part(address, '@', 2), '([A-Za-z0-9-]+\.)+[A-Za-z0-9-]+') THEN 'bad_domain'
    END AS problem
FROM contact_pieces
WHERE problem IS NOT NULL
