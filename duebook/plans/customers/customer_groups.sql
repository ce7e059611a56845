-- Each account takes the least account that it can reach, until nothing changes.
-- uses: trimmed_documents, role_addresses
WITH RECURSIVE traits AS (
    SELECT acct_no, 'name' AS kind, nullif(customer_name, '') AS trait FROM trimmed_documents WHERE acct_no <> ''
    UNION
    SELECT acct_no, 'mail', if(role = 'to' AND contains(address, '@'), lower(address), NULL) FROM role_addresses
), reach (acct_no, origin) AS (
    SELECT acct_no, acct_no FROM traits
    UNION
    SELECT there.acct_no, origin
    FROM reach JOIN traits here USING (acct_no) JOIN traits there USING (kind, trait)
    WHERE there.acct_no > origin
)
SELECT acct_no, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY acct_no
