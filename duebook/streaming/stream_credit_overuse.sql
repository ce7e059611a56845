-- uses: trimmed_credits
WITH worths AS (
    SELECT acct_no, doc_no, line_no, max(coalesce(void_total, 0) - doc_total)::DECIMAL(38, 4) AS worth
    FROM trimmed_credits
    WHERE doc_total < 0
    GROUP BY 1, 2, 3
), spent (acct_no, doc_no, line_no, amount) AS (
    SELECT trim(acct_no, ' '), trim(credit_doc_no, ' '), trim(credit_line_no, ' '), applied FROM check_headers
    UNION ALL
    SELECT trim(acct_no, ' '), trim(doc_no, ' '), trim(line_no, ' '), doc_total FROM refunds
        WHERE trim(ledger, ' ') = 'AP'
)
SELECT acct_no, doc_no, line_no, worth, count(*) AS uses, coalesce(sum(amount), 0) AS used, used - worth AS excess
FROM worths JOIN spent USING (acct_no, doc_no, line_no)
GROUP BY acct_no, doc_no, line_no, worth
HAVING excess >= 0.01
