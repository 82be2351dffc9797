"""Train one model on a whole corpus using local SGD with periodic averaging (Stich, 2019).

Documents are partitioned by id into shards, and shards are assigned to rounds (the ``turn``
column). In each round, every shard trains its own model replica and the replicas are then averaged.
Early rounds have few shards, because that is when learning is fastest and replicas diverge most.
The schedule depends only on the token count, so results do not depend on file layout or cluster,
and larger corpora get more rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, pmod, sqrt

from spreadloom.llm.arrays import unpack
from spreadloom.llm.gru import Gru, Trainer
from spreadloom.shared import matching_paths, create_scratch_dir

SHARD_TOKENS = 1 << 19
# Maximum number of replicas averaged by a single task or by the driver.
FAN_IN = 64

_MIN_SHARDS = 4
_FIRST_RATE, _LAST_RATE = 0.03, 0.006
_SHARDS_SCHEMA = "shard long, symbols binary"
_REPLICAS_SCHEMA = "shard long, tokens long, weights binary"


class TrainingSchedule(NamedTuple):
    """Assigns shards to rounds: round ``t`` starts at shard ``n_shards * (t / n_turns) ** 2``."""

    n_shards: int
    n_turns: int

    @classmethod
    def for_tokens(cls, n_tokens: int) -> TrainingSchedule:
        """Build a schedule. Shard size grows slowly for huge corpora, to 16M tokens at 100 TB."""
        shard_tokens = max(SHARD_TOKENS, 4 * math.isqrt(n_tokens))
        n_shards = max(math.ceil(n_tokens / shard_tokens), _MIN_SHARDS)
        return cls(n_shards, math.ceil(3 * math.cbrt(n_shards)))

    def most_shards(self, round_id: int) -> int:
        return self.n_shards * (2 * round_id + 1) // self.n_turns**2 + 1


def train(
    model: Gru, documents: DataFrame, n_tokens: int, bptt_steps: int, epochs: int
) -> Gru:
    """Train on all ``documents``, each with packed 16-bit ``symbols`` and a random key ``draw``."""
    spark = documents.sparkSession
    schedule = TrainingSchedule.for_tokens(n_tokens)
    shards_dir = f"{create_scratch_dir(spark, 'lm-shards')}/rows"
    sharded_docs = documents.withColumn("shard", pmod("draw", schedule.n_shards))
    shards = sharded_docs.groupBy("shard").applyInArrow(
        lambda rows: _concat_shard_symbols(rows), _SHARDS_SCHEMA
    )
    round_col = floor(sqrt(col("shard") / schedule.n_shards) * schedule.n_turns)
    shards.withColumn("turn", round_col).write.parquet(shards_dir, partitionBy="turn")

    partition_dirs = matching_paths(spark, f"{shards_dir}/turn=*")
    rounds = sorted(int(path.rsplit("=", 1)[1]) for path in partition_dirs) * epochs
    for round_id, learning_rate in zip(
        rounds, np.linspace(_FIRST_RATE, _LAST_RATE, len(rounds))
    ):
        round_shards = spark.read.schema(_SHARDS_SCHEMA).parquet(
            f"{shards_dir}/turn={round_id}"
        )
        replicas = _train_replicas(
            model, round_shards, float(learning_rate), bptt_steps
        )
        model = Gru(model.layout, average(replicas, schedule.most_shards(round_id)))
    return model


def average(copies: DataFrame, count: int) -> np.ndarray:
    """Tree-aggregate the token-weighted mean ``weights`` of up to ``count`` consecutive shards."""
    while count > FAN_IN:
        groups = copies.withColumn("parent", expr(f"shard DIV {FAN_IN}")).groupBy(
            "parent"
        )
        copies = groups.applyInArrow(
            lambda key, rows: _copy(key[0].as_py(), *_mean(rows)), _REPLICAS_SCHEMA
        )
        count = count // FAN_IN + 2
    return _mean(copies.toArrow())[1]


def _concat_shard_symbols(rows: pa.Table) -> pa.Table:
    sorted_rows = rows.sort_by([("draw", "ascending"), ("symbols", "ascending")])
    stream = b"".join(sorted_rows["symbols"].to_pylist())
    return pa.table({"shard": rows["shard"][:1], "symbols": [stream]})


def _train_replicas(
    model: Gru, shards: DataFrame, learning_rate: float, bptt_steps: int
) -> DataFrame:
    config, weights = model.layout, model.weights

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, symbols in (row for batch in batches for row in zip(*batch.columns)):
            trainer = Trainer(Gru(config, weights.copy()), learning_rate, bptt_steps)
            trainer.learn(np.frombuffer(symbols.as_py(), np.int16))
            yield from _copy(
                shard.as_py(), trainer.tokens, trainer.model.weights
            ).to_batches()

    return shards.mapInArrow(train_shards, _REPLICAS_SCHEMA)


def _copy(shard: int, tokens: int, weights: np.ndarray) -> pa.Table:
    return pa.table(
        {"shard": [shard], "tokens": [tokens], "weights": [weights.tobytes()]}
    )


def _mean(copies: pa.Table) -> tuple[int, np.ndarray]:
    copies = copies.sort_by("shard")
    tokens = copies["tokens"].to_numpy()
    weights = unpack(copies["weights"], np.float32)[0].reshape(len(copies), -1)
    return int(tokens.sum()), np.average(weights, axis=0, weights=tokens).astype(
        np.float32
    )
