WITH RECURSIVE documents AS (
    SELECT trim(COLUMNS(*), ' ')
    FROM order_documents raw
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trim(raw.doc_no, ' '), trim(raw.doc_category, ' ') ORDER BY raw.doc_no, raw.doc_category
    )
), walks AS (
    SELECT doc_no AS ticket_no, [doc_no] AS visited, parent_category, parent_doc_no, false AS looped
    FROM documents
    WHERE doc_category = 'TK'
    UNION ALL
    SELECT ticket_no, visited || [d.doc_no], d.parent_category, d.parent_doc_no, list_contains(visited, d.doc_no)
    FROM walks w JOIN documents d ON d.doc_no = w.parent_doc_no AND d.doc_category = w.parent_category
    WHERE w.parent_category = 'TK' AND NOT looped
), ends AS (
    FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY ticket_no)
)
SELECT
    ticket_no,
    CASE WHEN looped THEN 'loop' WHEN so.doc_no IS NOT NULL THEN 'order'
        WHEN e.parent_category IN ('SO', 'TK') THEN 'broken' ELSE 'other' END AS outcome,
    if(looped, NULL, visited[-1]) AS root_ticket_no,
    if(looped, NULL, len(visited) - 1)::INT AS hops,
    so.sales_order_no
FROM ends e
LEFT JOIN documents so ON so.doc_category = 'SO' AND so.doc_category = e.parent_category AND so.doc_no = e.parent_doc_no
