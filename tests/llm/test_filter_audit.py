import pytest
from pyspark.sql.functions import col, lit

from spreadloom.llm.filter_audit import (
    CLEANING_FILTERS,
    audit_filter_orders,
    evaluate_cleaning_filters,
)
from tests.helpers import settings
from tests.llm import brute
from tests.llm.corpora import (
    to_sorted_tuples,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic labels: regular, null, duplicated, conflicting, and with no matching document.
EDGE_CASE_LABELS = [
    *((doc_id, doc_id % 2, int(doc_id % 3 == 0)) for doc_id in range(0, 60, 3)),
    *((1, None, None), (35, 1, 0), (35, 1, 0), (35, 0, 1), (None, 1, 1), (999, 1, 1)),
]


def run_filter_audit(docs_df, labels):
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    flags_df = evaluate_cleaning_filters(
        docs_df, table(docs_df.sparkSession, labels, LABELS_SCHEMA)
    )
    return audit_filter_orders(
        flags_df, CLEANING_FILTERS, col("source"), loss_conditions
    )


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_edge_cases_match_brute_force_for_all_filter_orders(request, spark, joins):
    request.getfixturevalue(joins)
    rows = [
        *make_edge_case_rows(),
        (51, "BUY | BUY | BUY", ""),
        (54, f"{generate_text(0, 80)} 5%", "web"),
    ]
    result = run_filter_audit(table(spark, rows), EDGE_CASE_LABELS).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        brute.filter_interactions(rows, EDGE_CASE_LABELS)
    )


def test_each_filter_accepts_text_exactly_at_threshold(spark):
    def make_text(n_distinct, n_words):
        return " ".join(f"w{i % n_distinct}" for i in range(n_words))

    cases = {
        "A": (make_text(50, 50), make_text(49, 49)),
        "B": (make_text(65, 100), make_text(64, 100)),
        "C": ("A" + "😀" * 19, "A" + "😀" * 18),
        "D": ("a + b", "a | b"),
        "E": ("", None),
    }
    docs_df = table(
        spark, make_document_rows(text for texts in cases.values() for text in texts)
    )
    flag_rows = sorted(
        evaluate_cleaning_filters(docs_df, table(spark, [], LABELS_SCHEMA)).collect()
    )
    for i, filter_name in enumerate(cases):
        assert [row[filter_name] for row in flag_rows[2 * i : 2 * i + 2]] == [
            False,
            True,
        ]


def test_audits_custom_filters_and_attributions_sum_to_total_removed(spark):
    rows = [(True, False)] * 3 + [(True, True)] * 2 + [(None, True), (False, None)]
    flags_df = table(spark, rows, "X boolean, Y boolean")
    assert to_sorted_tuples(
        audit_filter_orders(flags_df, "XY", lit(None)).collect()
    ) == [
        ("", "XY", 1, 2, 5, 0, 3, 8),
        ("", "XY", 2, 1, 1, 2, 1, 4),
        ("", "YX", 1, 4, 3, 0, 1, 4),
        ("", "YX", 2, 1, 3, 2, 3, 8),
    ]
    with pytest.raises(ValueError, match="distinct capital"):
        audit_filter_orders(flags_df, "XX", lit(None))


def test_group_count_is_not_capped_by_cte_recursion_row_limit(spark):
    flags_df = spark.range(500).withColumns({"X": col("id") % 2 == 0, "Y": lit(True)})
    with settings(spark, {"spark.sql.cteRecursionRowLimit": "100"}):
        assert audit_filter_orders(flags_df, "XY", col("id")).count() == 500 * 2 * 2


def test_empty_input_returns_no_rows(no_docs):
    assert run_filter_audit(no_docs, EDGE_CASE_LABELS).collect() == []
