"""Reference implementations of selected reports in DuckDB SQL, run against views named after the tables."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)

BASE_LICENSE_PHRASES = f"""
WITH worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, place - 1 AS first_word, CASE
        WHEN words[place:place + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[place:place + 2] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[place:place + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
    END AS label
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM worded)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(first_word) AS first_word, max(first_word) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(10, len(words)) AS width FROM benchmark WHERE width > 0),
windows AS (
    SELECT item_id, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)
),
passages AS (
    SELECT doc_id, place, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM worded, (SELECT DISTINCT width FROM items))
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM worded WHERE len(words) > 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other_id) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
