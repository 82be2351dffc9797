"""Convert raw documents into token files for training, in five stages.

    spark-submit corpus_pipeline.py <input table directory> <token output directory>

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is written to Parquet and read back, so losing an executor never recomputes an earlier
stage. All stages except the last preserve every input column, and every stage returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spreadloom.llm.decontamination import drop_contaminated
from spreadloom.llm.jaccard_join import drop_near_duplicates
from spreadloom.llm.mixing import assign_cyclic_weights, mix_documents
from spreadloom.llm.quality import drop_low_quality
from spreadloom.llm.queries import SOURCE_WEIGHTS, export_tokens, read_table
from spreadloom.session import build_session
from spreadloom.shared import create_scratch_dir, spool

TOKEN_OUTPUT_DIR_CONF_KEY = "spark.spreadloom.tokenFolder"
SHUFFLE_SEED = 0


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Duplicate rows are all kept or all dropped, and ids do not affect the result.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Identical rows collapse to one, and null ids sort last. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that overlaps the benchmark, since the surrounding text may leak the answer.

    Rows are evaluated independently, regardless of id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the target source weights, preserving their ids.

    A null source forms its own group, a null text counts as zero words, and duplicate rows are
    sampled together.
    """
    return mix_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files and return its position and checksum, read back from them.

    Rows are shuffled with a fixed seed so that training does not see copies of a document
    consecutively. A null or empty text becomes a single end token. Duplicate rows and rows with
    null ids are all written. Output goes to ``spark.spreadloom.tokenFolder``, or to a scratch
    directory if that is unset.
    """
    output_dir = spark.conf.get(TOKEN_OUTPUT_DIR_CONF_KEY, None) or create_scratch_dir(
        spark, "tokens"
    )
    return export_tokens(docs, output_dir, SHUFFLE_SEED)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder on shared storage for the token files"
    )
    args = parser.parse_args()
    spark = build_session(overrides={TOKEN_OUTPUT_DIR_CONF_KEY: args.output})
    result_df = run(spark, args.tables)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
