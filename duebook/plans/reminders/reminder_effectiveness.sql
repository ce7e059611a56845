-- uses: trimmed_documents, invoice_receipts
WITH listed AS (
    SELECT
        customer_name, company_no, logged_at::DATE AS run_day,
        if(bool_or(status = 'SUCCESS'), 'reached', 'not_reached') AS outcome
    FROM reminder_log
    WHERE contains(run_label, '(prod ') AND customer_name IS NOT NULL AND company_no IS NOT NULL
    GROUP BY 1, 2, 3
), paid_by AS (
    FROM (SELECT DISTINCT customer_name, company_no, doc_no FROM trimmed_documents) JOIN invoice_receipts USING (doc_no)
    WHERE amount > 0
), followed AS (
    SELECT s.*, sum(amount) AS received
    FROM listed s
    LEFT JOIN paid_by p ON p.customer_name = s.customer_name AND p.company_no = s.company_no
        AND applied_day BETWEEN run_day + 1 AND run_day + 7
    GROUP BY ALL
)
SELECT
    run_day, outcome, count(*) AS statements, count(received) AS statements_paid,
    coalesce(sum(received), 0) AS amount_received, count(received) / count(*) AS paid_share
FROM followed
GROUP BY run_day, outcome
