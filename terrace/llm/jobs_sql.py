"""DuckDB reference queries for the corpus jobs whose results can be expressed in SQL."""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i : i + 4], ' ') FOR i IN generate_series(1, greatest(len(w) - 4, least(len(w), 1)))]
    ) AS shingles
    FROM words
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
