"""Lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spreadloom.shared import materialize
from spreadloom.sizing import spread

BROADCAST_SETTING = "spark.spreadloom.broadcastBytes"
_BROADCAST_BYTES = 16 << 20
_FIELD_BYTES = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Materialize ``lookup_df``, then use a broadcast join if it is small, else a salted join."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df.sparkSession, measure_bytes(lookup_df)):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, salt_by, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and measure one side of a non-skewed join, and broadcast it only if small."""
    df = materialize(df)
    return apply_join_hint(df, measure_bytes(df))


def apply_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint one side of a non-skewed join: broadcast if ``n_bytes`` is small, else sort-merge."""
    return df.hint("broadcast" if fits_broadcast(df.sparkSession, n_bytes) else "merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    n_bytes: int = 0,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys across all tasks.

    Adaptive query execution detects skew from a join's input size, so it misses small rows that
    each match a large lookup row. Here ``df`` is salted by a hash of ``salt_by``, and lookup rows
    are replicated only to the salts used by their key: a key that occurs once is not replicated.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    If ``n_bytes``, the stored size of the lookup data, is given, the partition count scales with it.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated = lookup_df.join(salted.select(*keys, "_salt").distinct(), list(keys))
    salted, replicated = (
        spread(side, n_bytes, *keys, "_salt") for side in (salted, replicated)
    )
    # Force a sort-merge join: the replicated side is as large as the result, which estimates based
    # on file sizes cannot predict.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return n_bytes < int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))


def measure_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _value_size_bytes(col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes + _FIELD_BYTES)).first()[0] or 0


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the number of bytes a value occupies in a row."""
    field_bytes = lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            field_bytes,
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            field_bytes,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return coalesce(total, field_bytes)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(field_bytes + octet_length(value), field_bytes)
    return field_bytes
