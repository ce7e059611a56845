-- The movements of credit lines that differ at most in their last update, added up by origin and date.
-- uses: credit_movements
SELECT
    origin, acct_no, doc_no, line_no, invoice_no, doc_date, doc_total, c_doc_total, void_total, c_void_total,
    change_date, change_amount, c_change_amount
FROM (
    SELECT * EXCLUDE (moved, c_moved, updated_at), sum(moved) AS change_amount, sum(c_moved) AS c_change_amount
    FROM credit_movements
    GROUP BY ALL
)
