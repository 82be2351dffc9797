"""Tests for PII detection. All addresses, numbers and credentials are synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spreadloom.llm.pii import find_personal_data
from spreadloom.llm.pii_mentions import find_mentions
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    table,
)

TEXT_FRAGMENTS = [
    *"a_@.-+( 1é😀",
    "@b.c",
    "0255.",
    "256.",
    "1.2.3.4",
    "4111 1111-11111111",
    "+1 555 0100",
]


def get_discovered_entities(result_df, texts):
    spans = [(row.doc_id, span) for row in result_df.collect() for span in row.spans]
    return {
        (doc_id, span.kind, texts[doc_id][span.start : span.end])
        for doc_id, span in spans
        if not span.by_rule
    }


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_based_mentions_match_reference_regexes(text):
    assert [
        mention[:3] for mention in find_mentions(text) if mention.kind
    ] == brute.find_pii_spans(text)


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1 ", "a.", "+1(", "a@", "0"):
        find_mentions(fragment * 100_000 + ".1.1.1 @")
    assert time.process_time() - start_time < 20


def test_edge_case_spans_match_reference_regexes(odd_docs):
    rows = find_personal_data(odd_docs).collect()
    actual = [(row.doc_id, [span[:3] for span in row.spans]) for row in rows]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, brute.find_pii_spans(text))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_confidence_propagates_over_multiple_hops_but_not_through_weak_patterns(
    spark, without_broadcasts
):
    local_numbers = [f"555-01{i:02d}" for i in range(8)]
    texts = [
        *(f"Ring me on +1 202 555 01{i:02d}" for i in range(90)),
        *(f"Ring me on {number}" for number in local_numbers),
        *(f"Night pager {number}" for number in [*local_numbers, "777-0123"]),
        "Then é 777-0123 rang",
        *(f"Order no {i}000000" for i in range(1, 20)),
        *["Order no +1 202 555 0100"] * 50,
    ]
    entities = get_discovered_entities(
        find_personal_data(table(spark, make_document_rows(texts))), texts
    )
    expected_values = [*local_numbers, *local_numbers, "777-0123", "777-0123"]
    assert entities == {
        (90 + i, "phone", value) for i, value in enumerate(expected_values)
    }


def test_bootstrapping_matches_brute_force_and_flags_seed_entities(spark):
    rng, texts = random.Random(0), []
    for context_index in range(12):
        seed_template = ["+1 202 555 01{:02d}", "u{}@example.org"][context_index % 2]
        templates = rng.choices(
            [seed_template, "code{:02d}x"],
            [14 - context_index, 1 + context_index // 2],
            k=20,
        )
        texts += [
            f"{'abcdefghijkl'[context_index]} {template.format(rng.randrange(40))}"
            for template in templates
        ]
    expected = brute.bootstrap_entities(
        [mention for text in texts for mention in find_mentions(text)]
    )
    result = find_personal_data(table(spark, make_document_rows(texts))).collect()
    spans_by_value = {
        texts[row.doc_id][span.start : span.end]: span
        for row in result
        for span in row.spans
    }
    assert spans_by_value.keys() == expected.keys() and any(
        value.startswith("code") for value in spans_by_value
    )
    for value, span in spans_by_value.items():
        assert (pytest.approx(span.confidence, abs=1e-5), span.kind) == expected[value]
        assert span.is_seed != value.startswith("code")


def test_detects_custom_seeded_entity_type_and_obfuscated_emails(spark):
    texts = [f"Staff badge QX-{i}234" for i in range(7)]
    texts += [
        *(f"mail to u{i}@example.org" for i in range(6)),
        "mail to u [at] example [dot] org",
    ]
    seeds_df = spark.createDataFrame(
        [("badge", f"qx-{i}234") for i in range(6)], ["kind", "value"]
    )
    entities = get_discovered_entities(
        find_personal_data(table(spark, make_document_rows(texts)), seeds_df), texts
    )
    expected_badges = {(i, "badge", f"QX-{i}234") for i in range(7)}
    assert entities == {*expected_badges, (13, "email", "u [at] example [dot] org")}


def test_named_credentials_seed_detection_of_unnamed_credentials(spark):
    credentials = [f"madeup{i}code" for i in range(7)]
    texts = [
        f'{name} = "{credential}"'
        for name, credential in zip(["token", "API_KEY", "secret"] * 2, credentials)
    ]
    texts += [f"Sent as bearer {credential}" for credential in credentials]
    texts += [
        "a token of thanks from room42b",
        "token: 1000000",
        "betoken: madeup9code",
    ]
    entities = get_discovered_entities(
        find_personal_data(table(spark, make_document_rows(texts))), texts
    )
    assert entities == {
        (doc_id, "credential", credential)
        for doc_id, credential in enumerate([*credentials[:6], *credentials])
    }


def test_empty_input_returns_no_rows(no_docs):
    assert find_personal_data(no_docs).collect() == []
