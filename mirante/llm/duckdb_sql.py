"""Brute-force DuckDB versions of the corpus queries that SQL can express, each named after its query in uppercase."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(word_pattern: str) -> str:
    return f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{word_pattern}')"


def _ngrams_sql(table: str, key: str, word_pattern: str, width: int) -> str:
    """Build a query for the n-gram of up to ``width`` words starting at each position (``place``) in each text."""
    return f"""
    SELECT {key}, place, list(word) OVER onwards AS run
    FROM (
        SELECT {key}, row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key}, row_number() OVER () AS row_no, {_words_sql(word_pattern)} AS words FROM {table})
    )
    WINDOW onwards AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING)
    """


_BETWEEN_SPACES = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_ngrams_sql("documents", "doc_id", _BETWEEN_SPACES, 5)}) WHERE len(run) = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

CONTAMINATION = f"""
WITH windows AS (
    SELECT item_id, run, len(run) AS width
    FROM ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC, 10)}) WHERE len(run) = 10 OR place = 1
), candidates AS (
    SELECT doc_id, place, run[1:width] AS run, width
    FROM ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC, 10)}), (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM candidates JOIN windows USING (run, width)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len({_words_sql(_ALPHANUMERIC)}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
