"""DuckDB reference implementations of the corpus queries that can be expressed in SQL.

They enumerate every window and compare every pair without hashes, sketches or indexes, so they are
independent of the operators they validate. Ids are assumed to be unique and non-null.
"""

from __future__ import annotations

import string
from itertools import permutations

from spreadloom.llm.words import WORD_PATTERN

_LOWERCASE_TEXT_SQL = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(
    table: str, id_column: str, text_expr: str, pattern: str, ngram_size: int
) -> str:
    """Build SQL for each word's position ``place``, text word count ``n`` and n-gram ``ahead``."""
    return f"""
    SELECT *, list(word) OVER (
        PARTITION BY {id_column}, text_no ORDER BY place
        ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) AS ahead
    FROM (
        SELECT {id_column}, text_no, len(words) AS n, generate_subscripts(words, 1) AS place,
            unnest(words) AS word
        FROM (
            SELECT {id_column}, row_number() OVER () AS text_no,
                regexp_extract_all({text_expr}, '{pattern}') AS words
            FROM {table}))"""


BENCHMARK_CONTAMINATION_SQL = f"""WITH
words AS ({_words("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN, 10)}),
phrases AS (
    SELECT DISTINCT item_id::VARCHAR AS item, ahead AS phrase, len(ahead) AS width
    FROM ({_words("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN, 10)})
    WHERE len(ahead) = least(n, 10)),
found AS (
    SELECT doc_id, place, width, item
    FROM (
        SELECT doc_id, place, ahead[1:width] AS phrase
        FROM words, (SELECT DISTINCT width FROM phrases))
    JOIN phrases USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM found)
    GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n FROM words) USING (doc_id)
    LEFT JOIN hits USING (doc_id)"""

REPEATED_PASSAGES_SQL = f"""WITH
words AS ({_words("documents", "doc_id", "text", WORD_PATTERN, 20)}),
starts AS (
    SELECT doc_id, place, word, len(ahead) = 20 AND row_number() OVER (
        PARTITION BY array_to_string(ahead, ' ') ORDER BY doc_id, place) > 1 AS is_repeat
    FROM words),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
        AS is_removed
    FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
        AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_TEXTS_SQL = f"""WITH RECURSIVE
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, array_to_string(ahead, ' ') AS shingle
        FROM ({_words("documents", "doc_id", _LOWERCASE_TEXT_SQL, WORD_PATTERN, 5)})
        WHERE len(ahead) = least(n, 5))),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY here, there, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS here FROM documents
    UNION SELECT doc_id, there FROM reach JOIN links USING (here))
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(here) AS component_id
FROM reach LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY doc_id"""


# Two words are neighbours if they differ by one substitution, insertion or deletion.
SPELLING_VARIANTS_SQL = rf"""WITH RECURSIVE
counted AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-z\xC0-\xFF]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
gaps AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM counted)),
near AS (
    SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest)
    UNION SELECT word, rest FROM gaps UNION SELECT rest, word FROM gaps),
ranked AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best,
        max(n) AS best_n
    FROM near JOIN counted ON other = counted.word WHERE other <> near.word GROUP BY ALL),
formed AS MATERIALIZED (
    SELECT word, if(best_n >= 5 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(best_n >= 5 * n, best_n, NULL) AS form_n
    FROM counted LEFT JOIN ranked USING (word)),
chains AS (
    SELECT word, word AS root, form AS onward FROM formed
    UNION ALL SELECT chains.word, onward, form FROM chains JOIN formed ON onward = formed.word)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN chains USING (word) WHERE onward IS NULL"""

FILTER_INTERACTIONS_SQL = f"""WITH
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '{WORD_PATTERN}') AS words
    FROM documents),
judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
orders AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM (SELECT unnest({list(map("".join, permutations("ABCDE")))}) AS filter_order)),
fates AS (
    SELECT *, filter_order[step] AS letter, coalesce(list_min(
        [strpos(filter_order, failed[n]) FOR n IN range(1, length(failed) + 1)]), 6) AS ends_at
    FROM judged, orders)
SELECT part, filter_order, step, count(*) FILTER (ends_at > step) AS kept,
    count(*) FILTER (ends_at = step) AS removed,
    count(*) FILTER (ends_at < step AND contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (ends_at = step AND is_good) AS good_lost,
    count(*) FILTER (ends_at = step AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter"""
