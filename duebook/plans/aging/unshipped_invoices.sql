-- uses: trimmed_headers
SELECT DISTINCT invoice_no
FROM (SELECT *, unnest(unit_prices) AS price FROM trimmed_headers)
WHERE company_no IN (1, 2) AND trim(house_airbill || master_airbill, ' ') = '' AND price <> 0 AND invoice_no IS NOT NULL
