-- Open invoice lines and the lines of unused credits, however little they are worth.
-- uses: document_balances, numbered_cheques, credit_balances, trimmed_documents
WITH open_by_a_cent AS (
    FROM document_balances
    WHERE in_force AND round(CASE currency_state WHEN 0 THEN open_balance WHEN 1 THEN c_open_balance END, 2) > 0
), paid AS (
    SELECT invoice_no, sum(amount) AS paid
    FROM open_by_a_cent JOIN numbered_cheques USING (invoice_no)
    GROUP BY invoice_no
), items AS (
    SELECT 'invoice' AS item_type, o.*, round(doc_total - coalesce(p.paid, 0), 2)::DECIMAL(38, 2) AS oa
    FROM open_by_a_cent o LEFT JOIN paid p USING (invoice_no)
    UNION ALL BY NAME
    SELECT 'credit' AS item_type, d.*, balance AS oa
    FROM trimmed_documents d JOIN credit_balances USING (invoice_no, line_no)
    WHERE d.doc_total < 0
)
SELECT
    item_type, doc_no, line_no, invoice_no, company_no, acct_no, sub_code, customer_name, doc_status,
    parent_category, parent_doc_no, salesperson, doc_date, due_date, post_gl_date, doc_total, oa
FROM items
