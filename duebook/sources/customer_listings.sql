SELECT trim(acct_no, ' ') AS acct_no, trim(sub_code, ' ') AS sub_code, sales_region
FROM customer_search
WHERE trim(party_type, ' ') IN ('C', 'B')
