-- Every non-empty piece of every address cell, with Unicode white space stripped.
WITH pieces AS (
    SELECT *, unnest(cell) AS piece, generate_subscripts(cell, 1)::INT AS piece_no
    FROM (SELECT *, regexp_split_to_array(email, '[;,]') AS cell FROM contacts)
)
SELECT
    * EXCLUDE (cell, piece),
    regexp_replace(acct_no, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS account,
    regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS address
FROM pieces
WHERE address <> ''
