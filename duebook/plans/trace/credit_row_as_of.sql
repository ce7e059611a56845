-- uses: credit_history
WITH dated AS (
    SELECT
        *,
        acct_no || doc_no || line_no || invoice_no IS NOT NULL AS keyed,
        max(change_date) FILTER (side = 'past')
            OVER (PARTITION BY acct_no, doc_no, line_no, invoice_no, doc_date) AS last_past
    FROM credit_history
)
SELECT * EXCLUDE (keyed, last_past)
FROM dated
WINDOW credit AS (PARTITION BY acct_no, doc_no, line_no, invoice_no, doc_date)
QUALIFY seq = coalesce(
    min(seq) FILTER (keyed AND side = 'future') OVER credit,
    min(seq) FILTER (keyed AND change_date = last_past) OVER credit,
    min(seq) FILTER (side IS NULL AND balance_before <> 0) OVER credit
)
