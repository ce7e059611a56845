"""Brute-force reference SQL (DuckDB) for the corpus queries expressible in SQL. Assumes that ids are unique."""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[place:place + 2], ' ') FOR place IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
        AS both_sides(is_item, id, text)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS phrase
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i USING (phrase) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

UNREPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, true AS is_line, regexp_extract_all(text, '[^\n]*\n|[^\n]+') AS units FROM documents
    UNION ALL
    SELECT doc_id, false, regexp_extract_all(text, '[^.!?。！？\n]*(?:[.!?。！？]+[ \t\r]*\n?|\n)|[^.!?。！？\n]+')
    FROM documents
), units AS (
    SELECT doc_id, is_line, unnest(units) AS unit, generate_subscripts(units, 1) AS place FROM split
), normalised AS (
    SELECT *, length(unit) AS chars, trim(CASE
        WHEN regexp_matches(unit, '[\p{L}\p{N}]') THEN regexp_replace(lower(unit), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')
        ELSE regexp_replace(unit, '[\t-\r\x85\p{Z}]+', ' ', 'g')
    END) AS plain
    FROM units
), judged AS (
    SELECT *, sum(chars) OVER (PARTITION BY is_line, doc_id ORDER BY place) AS stop, stop - chars AS start,
        plain <> '' AND row_number() OVER (PARTITION BY is_line, plain ORDER BY doc_id, place) > 1 AS repeats
    FROM normalised
), runs AS (
    SELECT *, count(*) FILTER (plain <> '' AND NOT repeats) OVER (PARTITION BY doc_id ORDER BY place) AS run
    FROM judged WHERE NOT is_line
), sentences AS (
    SELECT s.*, CASE WHEN l.repeats THEN l.place END AS repeated_line,
        l.repeats OR s.repeats AND sum(s.chars) FILTER (s.repeats) OVER (PARTITION BY s.doc_id, run) >= 150 AS goes
    FROM runs s ASOF JOIN (FROM judged WHERE is_line) l ON s.doc_id = l.doc_id AND s.start >= l.start
), stretches AS (
    SELECT *, count(*) FILTER (NOT goes OR repeated_line IS NOT NULL) OVER (PARTITION BY doc_id ORDER BY place) AS gaps
    FROM sentences
), spans AS (
    SELECT doc_id, goes, min(start) AS start, max(stop) AS stop, string_agg(unit, '' ORDER BY place) AS piece
    FROM stretches GROUP BY doc_id, goes, repeated_line, CASE WHEN repeated_line IS NULL THEN gaps END
)
SELECT doc_id,
    coalesce(string_agg(piece, '' ORDER BY start) FILTER (NOT goes), '') AS text,
    count(*) FILTER (goes) AS n_removed,
    coalesce(sum(stop - start) FILTER (goes), 0)::BIGINT AS n_chars_removed,
    coalesce(string_agg(start || ':' || stop, ',' ORDER BY start) FILTER (goes), '') AS removed_spans
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
