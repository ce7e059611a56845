-- uses: role_addresses
SELECT
    acct_no,
    coalesce(string_agg(address, ', ' ORDER BY contact_id, piece_no) FILTER (role = 'to'), '') AS to_list,
    coalesce(string_agg(address, ', ' ORDER BY contact_id, piece_no) FILTER (role = 'cc'), '') AS cc_list,
    coalesce(string_agg(address, ', ' ORDER BY contact_id, piece_no) FILTER (role = 'from'), '') AS from_list
FROM role_addresses
GROUP BY acct_no
