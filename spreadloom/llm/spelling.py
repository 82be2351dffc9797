"""Group the spelling variants in a corpus under their most frequent forms.

The vocabulary forms a frequency-vector trie, range-partitioned by path into *sections* of bounded
size. Searching the section boundaries alone finds the sections within each word's edit budget.
The word is replicated to those sections, and each searches its own part of the trie. Tasks return
per-word aggregates instead of the matching pairs.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    percentile_approx,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from spreadloom.llm.arrays import sorted_distinct
from spreadloom.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    find_one_edit_pairs,
)
from spreadloom.llm.linking import group_into_tiles
from spreadloom.llm.texts import cache_per_worker, text_or_empty
from spreadloom.operators.joins import lookup_join
from spreadloom.shared import materialize, spool

LETTER_RUN_PATTERN = r"[A-Za-zÀ-ÿ]+"
SECTION_LETTERS = 1 << 21

# Limits the number of broadcast boundaries. Oversized sections are split into tiles.
_MAX_SECTIONS = 1 << 14
# Fraction of a section's capacity for its own words (residents). The rest is for words
# replicated from other sections (visitors).
_RESIDENT_SHARE = 1 / 8
_RESIDENT, _VISITOR = 0, 1
_SECTION_ASSIGNMENTS_SCHEMA = "word string, n long, section long, kind long"
_TOTALS_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` code points with count ``n >= min_count``.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF in the full text, with A-Z lower-cased. Null
    texts have no words, and duplicate rows are each counted. Ids and other columns are ignored.
    """
    letter_runs = explode(
        regexp_extract_all(text_or_empty(), lit(LETTER_RUN_PATTERN), 0)
    )
    words = docs.select(letter_runs.alias("word")).filter(length("word") >= min_length)
    lowercased = translate(
        "word", string.ascii_uppercase, string.ascii_lowercase
    ).alias("word")
    counts = (
        words.groupBy("word").count().groupBy(lowercased).agg(F.sum("count").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_spelling_variants(
    counts: DataFrame, ratio: float = 5, section_letters: int = SECTION_LETTERS
) -> DataFrame:
    """Map each ``word`` with count ``n`` to the much more frequent spelling it is a variant of.

    Two words are neighbours if their Levenshtein distance in code points is exactly one. A word's
    ``form`` is its most frequent neighbour, provided that is at least ``ratio`` times as frequent;
    ties go to the first in code-point order. Each task holds about ``2 * section_letters`` letters.

    Returns ``word``, ``form``, ``root`` (the end of the chain of forms), ``n``, ``n_near`` and
    ``form_n``. The search is exact for words of any length and alphabet.

    Rows with a null or empty word or without a positive count are dropped, and counts of duplicate
    words are summed. Other columns are ignored, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, so the ratio lies above 1"
        )
    word = col("word")
    n = col("n")
    best_n = col("best_n")
    valid_counts = counts.filter((word != "") & (n > 0))
    words = spool(
        valid_counts.groupBy(word).agg(F.sum(n).cast("long").alias("n")), "vocabulary"
    )
    assignments = _assign_sections(
        words, _compute_section_boundaries(words, section_letters)
    )
    tiles = group_into_tiles(assignments, ["section"], section_letters)
    totals = tiles.applyInArrow(
        lambda rows: _find_neighbours(rows), _TOTALS_SCHEMA
    ).groupBy(word, n)
    best = F.min(
        when(best_n > 0, struct((-best_n).alias("rank"), "best", best_n))
    ).alias("top")
    neighbour_stats = totals.agg(F.sum("n_near").alias("n_near"), best).select(
        "*", "top.*"
    )
    has_form = best_n >= n * ratio
    form = when(has_form, col("best"))
    form_n = when(has_form, best_n)
    word_forms = materialize(
        neighbour_stats.select(
            word, form.alias("form"), n, "n_near", form_n.alias("form_n")
        )
    )
    with_roots = word_forms.join(_resolve_roots(word_forms), "word", "left")
    root = coalesce("root", word)
    return with_roots.select(word, "form", root.alias("root"), n, "n_near", "form_n")


def _compute_section_boundaries(words: DataFrame, section_letters: int) -> np.ndarray:
    """Return the starting trie path of each section except the first."""

    def encode_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"path": EncodedWords(batch["word"]).paths})
            for batch in batches
        )

    n_letters = words.agg(F.sum(length("word"))).first()[0] or 0
    n_sections = min(
        math.ceil(n_letters / (section_letters * _RESIDENT_SHARE)), _MAX_SECTIONS
    )
    if n_sections < 2:
        return np.zeros(0, np.int64)
    probabilities = lit(np.arange(1, n_sections) / n_sections)
    quantiles = percentile_approx("path", probabilities, 8 * n_sections)
    return np.unique(
        words.mapInArrow(encode_paths, "path long").agg(quantiles).first()[0]
    )


def _assign_sections(words: DataFrame, boundaries: np.ndarray) -> DataFrame:
    """Emit each word once for its own section and once for every other section it must search.

    When a search exits the boundary trie, the entire subtree below lies within one section.
    """
    get_boundary_index = cache_per_worker(
        words.sparkSession, lambda paths: (paths, FrequencyTrie(paths)), boundaries
    )

    def route_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        section_starts, trie = get_boundary_index()
        for batch in batches:
            queries = EncodedWords(batch["word"])
            assignment_keys = [
                np.searchsorted(section_starts, states.path, "right") * len(batch)
                + states.query
                for states in trie.search(queries, with_exits=True)
            ]
            sections, row_indices = np.divmod(
                sorted_distinct(np.concatenate(assignment_keys)), len(batch)
            )
            is_resident = (
                sections
                == np.searchsorted(section_starts, queries.paths, "right")[row_indices]
            )
            kinds = np.where(is_resident, _RESIDENT, _VISITOR)
            yield batch.take(row_indices).append_column(
                "section", sections
            ).append_column("kind", kinds)

    assignments = spool(
        words.mapInArrow(route_words, _SECTION_ASSIGNMENTS_SCHEMA), "visits"
    )
    return assignments.withColumns({"node": F.hash("word"), "load": length("word")})


def _find_neighbours(rows: pa.Table) -> pa.Table:
    """Return each word's neighbour count and most frequent neighbour within one tile."""
    rows = rows.sort_by([("n", "descending"), ("word", "ascending")])
    part = rows["part"].to_numpy()
    is_resident = rows["kind"].to_numpy() == _RESIDENT
    low = rows["low"][0].as_py()
    high = rows["high"][0].as_py()
    n_near = np.zeros(len(rows), np.int64)
    best_idx = np.full(len(rows), len(rows))
    for query_part, index_part in {(low, high), (high, low)}:
        sides = np.flatnonzero(part == query_part), np.flatnonzero(
            (part == index_part) & is_resident
        )
        for query_idx, match_idx, is_mutual in find_one_edit_pairs(
            *(EncodedWords(rows["word"].take(s)) for s in sides)
        ):
            pairs = np.array([sides[0][query_idx], sides[1][match_idx]])
            pairs = pairs[:, ~is_mutual | (pairs[0] < pairs[1])]
            np.add.at(n_near, pairs.ravel(), 1)
            np.minimum.at(best_idx, pairs.ravel(), pairs[::-1].ravel())
    best_neighbours = rows.select(["word", "n"]).take(
        pa.array(best_idx, mask=n_near == 0)
    )
    totals = {
        "n_near": n_near,
        "best": best_neighbours["word"],
        "best_n": best_neighbours["n"],
    }
    should_emit = is_resident | (n_near > 0)
    return pa.table({"word": rows["word"], "n": rows["n"], **totals}).filter(
        should_emit
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per pass."""
    pointers = word_forms.filter("form IS NOT NULL").select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = pointers.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = spool(
            lookup_join(pointers, next_hops, ["root"], "word", "left"), "roots"
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return pointers
        pointers = joined.select("word", coalesce("further", "root").alias("root"))
