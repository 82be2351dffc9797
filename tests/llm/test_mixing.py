import pytest
from pyspark.sql.functions import col, lit, xxhash64

from spreadloom.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from spreadloom.llm.texts import row_key
from tests.llm import brute
from tests.llm.corpora import to_sorted_tuples, make_edge_case_rows, table

WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    rows = [(0, "", source) for source in ["é", None, "a", "Z", "a", "", "a10", "a2"]]
    weights = dict(assign_cyclic_weights(table(spark, rows), (5, 2, 1)).collect())
    assert weights == {"": 5, "Z": 2, "a": 1, "a10": 5, "a2": 2, "é": 1, None: 5}


def test_excess_budget_is_redistributed_and_sampling_follows_inclusion_probabilities(
    spark, without_broadcasts
):
    doc_counts = {"tiny": 100, "small": 1000, None: 2000, "hot": 6000, "unwanted": 900}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = table(
        spark,
        [
            (doc_id, "w " * (1 + doc_id % 2 * 2), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    weights_df = table(
        spark,
        [("tiny", 9.0), ("small", 1.0), (None, 1.0), ("hot", 1.0)],
        WEIGHTS_SCHEMA,
    )
    preference = (col("doc_id") % 4 < 2).cast("double")
    plan_pdf = (
        plan_mix(docs_df, weights_df, budget=0.81, preference=preference)
        .toPandas()
        .fillna("null")
    )

    by_source = plan_pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    expected = {"tiny": 400, "small": 4000, "null": 5900, "hot": 5900, "unwanted": 0}
    assert by_source.target.to_dict() == pytest.approx(expected)
    assert (by_source.taken - by_source.target).abs().max() <= 1.5
    assert plan_pdf.groupby("source").copies.agg(set).tolist() == [
        {0, 1},
        {1, 2},
        {2},
        {2},
        {0},
    ]
    sampling_rates = (
        plan_pdf[plan_pdf.source == "hot"].groupby("inclusion").copies.mean()
    )
    assert sampling_rates.index[1] - sampling_rates.index[0] > 0.2
    assert sampling_rates.tolist() == pytest.approx(
        sampling_rates.index.tolist(), abs=0.03
    )


def test_sample_counts_match_reference_pareto_sampling(spark):
    sources = ["hot", "hot", "hot", "books", "web", "web", None]
    rows = [(i, "w " * (i * 37 % 500), sources[i % len(sources)]) for i in range(400)]
    docs_df, sizes_by_source = table(spark, rows), {}
    for doc_id, text, source in rows:
        sizes_by_source.setdefault(source, {})[doc_id] = len(brute.words(text))
    hashes = docs_df.select("doc_id", xxhash64(lit(3), row_key())).collect()
    uniform_draws = {
        doc_id: hash_value % 2**64 / 2**64 for doc_id, hash_value in hashes
    }
    targets = brute.compute_mix_targets(
        {
            source: sum(doc_sizes.values())
            for source, doc_sizes in sizes_by_source.items()
        }
    )
    expected = {}
    for source, target in targets.items():
        expected |= brute.pareto_sample_counts(
            sizes_by_source[source], uniform_draws, target
        )

    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), seed=3)
    assert dict(plan_df.select("doc_id", "copies").collect()) == expected


def test_edge_case_mix_matches_plan_regardless_of_partitioning(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, (5, 2, 1))
    plan_rows = plan_mix(odd_docs, weights_df, budget=0.1).collect()
    expected_sizes = [
        (doc_id, len(brute.words(text)), source)
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == to_sorted_tuples(expected_sizes)
    assert {row.copies for row in plan_rows} == {0, 1, 2}

    mixed_df = mix_documents(odd_docs.repartition(5), weights_df, budget=0.1)
    sampled = [
        (row.doc_id, len(brute.words(row.text)), row.source)
        for row in mixed_df.collect()
    ]
    planned = [
        (row.doc_id, row.size, row.source)
        for row in plan_rows
        for _ in range(row.copies)
    ]
    assert (
        to_sorted_tuples(sampled) == to_sorted_tuples(planned)
        and mixed_df.columns == odd_docs.columns
    )


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1,))).collect() == []
