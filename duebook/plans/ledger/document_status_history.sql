-- uses: trimmed_documents
WITH versions AS (
    SELECT doc_no, line_no, updated_at, max(doc_status) AS doc_status
    FROM trimmed_documents
    WHERE doc_no IS NOT NULL AND line_no IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY ALL
), turns AS (
    FROM versions
    QUALIFY [doc_status] IS DISTINCT FROM lag([doc_status]) OVER (PARTITION BY doc_no, line_no ORDER BY updated_at)
)
SELECT
    doc_no, line_no, (row_number() OVER in_time)::INT AS period_no, doc_status, updated_at AS valid_from,
    lead(updated_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_time AS (PARTITION BY doc_no, line_no ORDER BY updated_at)
