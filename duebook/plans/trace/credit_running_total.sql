-- uses: credit_changes
SELECT
    *, (row_number() OVER so_far)::INT AS seq,
    sum(change_amount) OVER so_far AS used, sum(c_change_amount) OVER so_far AS c_used
FROM credit_changes
WINDOW so_far AS (
    PARTITION BY acct_no, doc_no, line_no, invoice_no, doc_date
    ORDER BY change_date NULLS LAST, change_amount DESC NULLS LAST,
        doc_total NULLS LAST, c_doc_total NULLS LAST, void_total NULLS LAST, c_void_total NULLS LAST
    ROWS UNBOUNDED PRECEDING
)
