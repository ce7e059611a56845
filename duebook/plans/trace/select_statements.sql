-- uses: statement_groups
FROM statement_groups WHERE customer_name = 'Quorvanth Airways'
