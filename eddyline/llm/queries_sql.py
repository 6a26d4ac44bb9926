"""Brute-force reference implementations of the corpus jobs in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_FOLDED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_FOLDED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_NON_BLANKS = rf"regexp_extract_all({_FOLDED}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(table: str, key: str, size: str) -> str:
    """Build a subquery of all ``size``-grams in ``words``, each with its zero-based ``start``."""
    return f"""(
    SELECT {key}, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + size], ' ')
            FOR i IN range(len(words) - size + 1)]) AS run
    FROM (SELECT *, {size} AS size FROM {table} WHERE len(words) > 0))"""


BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS {_ngrams_sql("items", "item_id", "least(len(words), 10)")},
hits AS (
    SELECT doc_id, item_id, unnest(range(found.start, found.start + found.size)) AS word
    FROM {_ngrams_sql("docs, (SELECT DISTINCT size AS n FROM windows)", "doc_id", "n")} AS found
    JOIN windows USING (run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS fixed FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.fixed, other.fixed)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 100 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

NAMED_LICENSES = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
names(run, label) AS (VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
    ('cc by', 'cc-by'), ('mit license', 'mit')),
places AS (
    FROM {_ngrams_sql("docs, (VALUES (2), (4)) AS sizes(n)", "doc_id", "n")} JOIN names USING (run))
SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_NON_BLANKS} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run FROM {_ngrams_sql("docs", "doc_id", "least(len(words), 4)")}),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM sized AS one JOIN sized AS other USING (run)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))),
reached(doc_id, from_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other_id, from_id FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(from_id) AS component_id,
    min(from_id) = doc_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id
"""
