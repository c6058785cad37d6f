"""Unoptimised DuckDB SQL reference implementations of some of the text queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER () AS text_no,
        regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id AS id, text, false AS is_item FROM documents
        UNION ALL SELECT item_id, text, true FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT
        text_no, id, is_item, width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts
    JOIN widths ON NOT is_item OR width = least(len(words), 10)
),
hits AS (
    SELECT own.text_no, item.id::VARCHAR AS item_id, unnest(range(own.start, own.start + own.width)) AS word_no
    FROM windows AS own
    JOIN windows AS item ON own.phrase = item.phrase AND item.is_item AND NOT own.is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts
LEFT JOIN hits USING (text_no)
WHERE NOT is_item
GROUP BY text_no, id, len(words)
"""

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT
        row_number() OVER () AS set_no,
        doc_id,
        list_distinct([
            array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
        ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
members AS (SELECT set_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.set_no, other.set_no AS other_no
    FROM members AS one
    JOIN members AS other USING (shingle)
    GROUP BY one.set_no, other.set_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached(set_no, other_id) AS (
    SELECT set_no, doc_id FROM sets
    UNION
    SELECT other_no, other_id FROM reached JOIN links USING (set_no)
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id
FROM sets
JOIN reached USING (set_no)
GROUP BY set_no, doc_id, len(shingles)
"""
