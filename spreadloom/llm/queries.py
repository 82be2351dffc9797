"""Queries that run each corpus operator with production settings on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    sha2,
    size,
    substring,
    transform,
)

from spreadloom.llm.decontamination import find_contamination
from spreadloom.llm.embedding_dedup import find_near_duplicate_vectors
from spreadloom.llm.filter_audit import (
    CLEANING_FILTERS,
    audit_filter_orders,
    evaluate_cleaning_filters,
)
from spreadloom.llm.jaccard_join import cluster_similar_documents
from spreadloom.llm.lm_scoring import score_documents
from spreadloom.llm.mixing import assign_cyclic_weights, plan_mix
from spreadloom.llm.packing import pack_documents
from spreadloom.llm.pii import find_personal_data
from spreadloom.llm.pii_mentions import RULE_BASED_KINDS
from spreadloom.llm.quality import classify_quality
from spreadloom.llm.spelling import count_words, group_spelling_variants
from spreadloom.llm.substring_dedup import remove_repeated_passages
from spreadloom.llm.token_counts import CountCache, count_tokens
from spreadloom.llm.token_files import read_token_files, write_token_files
from spreadloom.llm.tokenizing import TokenizerFile
from spreadloom.shared import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 1
MAX_PADDING = 0.01

_ID_BYTES = 4


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_training_tokenizer() -> TokenizerFile:
    return TokenizerFile("word_bpe_49k.json", by_word=True)


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links to near duplicates with the same label, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's log probability under a model trained on 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, folder), held_out)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's tokens with a cold cache, flagging texts that exceed the context window."""
    cache = CountCache(spark, create_scratch_dir(spark, "count-cache"))
    counts = count_tokens(
        read_table(spark, folder), TokenizerFile("piece_bpe_32k.model"), cache
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(rule_based_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    rule_based_spans = F.filter("spans", lambda span: span.by_rule)
    return find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in RULE_BASED_KINDS],
        sha2(format_spans(rule_based_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's probability of being good prose, and whether to keep it."""
    return classify_quality(read_table(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each text's words that overlap the benchmark, and summarise the matched items."""
    contamination = find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's location."""
    return export_tokens(read_table(spark, folder), create_scratch_dir(spark, "tokens"))


def export_tokens(
    docs: DataFrame, target: str, order_seed: int | None = None
) -> DataFrame:
    """Write token files to ``target``, then read each document back to compute its checksum."""
    write_token_files(
        docs, load_training_tokenizer(), target, EOS_TOKEN_ID, order_seed=order_seed
    )
    written = read_token_files(docs.sparkSession, target)
    return written.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's count of words removed as repeated passages, and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, folder))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words taken from each document for a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, folder)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate texts at 80% Jaccard similarity of their 5-word shingles."""
    return cluster_similar_documents(read_table(spark, folder))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each frequent long word to the much more common spelling it is a variant of."""
    return group_spelling_variants(count_words(read_table(spark, folder)))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report per source what the five cleaning filters remove at each step of every ordering."""
    filter_results = evaluate_cleaning_filters(
        read_table(spark, folder), read_table(spark, folder, "labels")
    )
    loss_conditions = {"good_lost": col("is_good"), "toxic_lost": col("is_toxic")}
    return audit_filter_orders(
        filter_results, CLEANING_FILTERS, col("source"), loss_conditions
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of 2,048 token ids and return each piece's location."""

    def with_checksum(piece: Column) -> Column:
        ids = substring("ids", piece.offset * _ID_BYTES + 1, piece.length * _ID_BYTES)
        return piece.withField("ids_crc32", crc32(ids))

    docs = read_table(spark, folder)
    sequences = pack_documents(
        docs, load_training_tokenizer(), EOS_TOKEN_ID, max_padding=MAX_PADDING
    )
    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
