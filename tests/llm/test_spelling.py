"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm.frequency_trie import (
    FrequencyTrie,
    EncodedWords,
    find_one_edit_pairs,
)
from spreadloom.llm.spelling import count_words, group_spelling_variants
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    table,
)

COUNTS_SCHEMA = "word string, n long"
# The letters a and v share a group, and a long run of one letter makes its count wrap around.
WORDS = st.builds(
    lambda text, run_length: text + "a" * run_length,
    st.text("avbé😀", min_size=1, max_size=3),
    st.sampled_from([0, 6, 7]),
)


def collect_variant_groups(spark, counts, **options):
    return to_sorted_tuples(
        group_spelling_variants(
            table(spark, list(counts), COUNTS_SCHEMA), **options
        ).collect()
    )


@settings(deadline=None, database=None)
@given(st.lists(WORDS, unique=True, max_size=60))
def test_trie_finds_each_one_edit_pair_exactly_once(words):
    encoded_words = EncodedWords(pa.array(words, pa.string()))
    actual = [
        tuple(sorted((a, b)))
        for batch in find_one_edit_pairs(encoded_words, encoded_words)
        for a, b, is_mutual in zip(*batch)
        if a < b or not is_mutual
    ]
    pairs = combinations(range(len(words)), 2)
    expected = [(a, b) for a, b in pairs if brute.is_one_edit_apart(words[a], words[b])]
    assert sorted(actual) == expected


def test_search_visits_only_leaves_within_edit_budget():
    words = ["bcd", "dcb", "cd", "cde", "d", "def", "bcdef"]
    trie = FrequencyTrie(EncodedWords(pa.array(words)).paths)
    leaves = {
        leaf
        for matches in trie.search(EncodedWords(pa.array(["bcd"])))
        for leaf in matches.node
    }
    assert [word for word, leaf in zip(words, trie.leaf_of) if leaf in leaves] == words[
        :4
    ]


@pytest.mark.parametrize("section_letters", [3000, 1 << 21])
def test_dense_vocabulary_and_skewed_leaf_match_brute_force(spark, section_letters):
    rng = random.Random(0)
    words = {"".join(rng.choices("abvé", k=rng.randint(1, 6))) for _ in range(500)}
    words |= {"".join(letters) for letters in permutations("aabvéx")}
    counts = {word: 3 ** rng.randrange(12) for word in sorted(words)}
    result = collect_variant_groups(
        spark, counts.items(), section_letters=section_letters
    )
    assert result == to_sorted_tuples(brute.spelling_variants(counts))


def test_variants_resolve_to_root_and_ties_break_lexicographically(
    spark, without_broadcasts
):
    chain = [("x" * length, 5**length) for length in range(1, 8)]
    tied = [("cat", 2), ("cot", 10), ("cÀt", 10), ("dog", 2), ("dig", 9), ("dgo", 99)]
    result = {row[0]: row[1:] for row in collect_variant_groups(spark, chain + tied)}
    assert result["x"] == ("xx", "x" * 7, 5, 1, 25)
    assert result["cat"] == ("cot", "cot", 2, 2, 10)
    assert result["dog"] == (None, "dog", 2, 1, None)
    assert result["dgo"] == (None, "dgo", 99, 0, None)


def test_handles_very_long_duplicate_and_invalid_words(spark):
    long_word = "ab" * 150_000
    rows = [
        (long_word, 30),
        (long_word, 20),
        (long_word[1:], 10),
        (None, 9),
        ("", 9),
        ("a", None),
        ("b", 0),
    ]
    assert collect_variant_groups(spark, rows) == [
        (long_word, None, long_word, 50, 1, None),
        (long_word[1:], long_word, long_word, 10, 1, 50),
    ]


def test_counts_words_in_edge_case_rows(spark, odd_docs):
    counts = Counter(
        word
        for _, text, _ in make_edge_case_rows()
        for word in brute.tokenize_letters(text)
    )
    expected = [(word, n) for word, n in counts.items() if len(word) >= 6 and n >= 3]
    assert to_sorted_tuples(
        count_words(odd_docs, min_count=3).collect()
    ) == to_sorted_tuples(expected)
    mixed_df = table(spark, make_document_rows(["ÉCOLE,École;école×2Āb"]))
    assert to_sorted_tuples(count_words(mixed_df, 1, 1).collect()) == [
        ("b", 1),
        ("École", 2),
        ("école×", 1),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert group_spelling_variants(count_words(no_docs)).collect() == []
