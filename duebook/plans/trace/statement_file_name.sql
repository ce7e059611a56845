-- uses: statement_groups
SELECT
    customer_name, company_no,
    (customer_name || '_Com' || company_no).regexp_replace('[^\pL\pN _-]', '_', 'g').trim(' ').replace(' ', '_')[:80]
        || '_120000.html' AS file_name
FROM statement_groups
