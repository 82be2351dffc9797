"""Read and write token ids as seekable Zstandard files, with one frame per document.

A frame holds little-endian unsigned ids of two bytes, or four for a large vocabulary. Each file's
metadata is a JSON object with that width (``id_bytes``) and the ``doc_ids`` of its frames. A
``manifest`` Parquet table in the same folder lists the files in order. It is committed last and
references only files from successful task attempts, so a lost executor can leave an orphaned file
but cannot corrupt the data.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exists,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadloom.llm.arrays import lengths_to_offsets, run_start_mask
from spreadloom.llm.seekable import FrameReader, FrameWriter
from spreadloom.llm.texts import iter_chunks, doc_id, text_bytes, with_random_key
from spreadloom.llm.tokenizing import Encoder, TokenizerFile
from spreadloom.sources.task_folders import resolve_executor_folder, writing_to

FILE_TOKENS = 1 << 27

_CHUNK_BYTES = 6 << 20
_BUFFER_BYTES = 4 << 20
# Per-document overhead, in tokens, counted toward the file size. This bounds the seek table.
_DOCUMENT_TOKENS = 256
_FILES_SCHEMA = "part long, number long, name string, first_id long, last_id long, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


class _EncodedDocuments(NamedTuple):
    file_number: int
    doc_id: int | None
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
    order_seed: int | None = None,
) -> DataFrame:
    """Write each full text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    If ``order_seed`` is set, documents are shuffled for training instead. The order is determined
    by the seed and the rows, and duplicate rows are spread apart.

    ``folder`` is resolved like any Spark path and must not already contain a manifest. The job
    fails unless every task can access it. Files roll over at about ``file_tokens`` tokens. Returns
    the manifest: each file's ``name``, ``first_id`` (minimum id), ``last_id`` (maximum id),
    ``n_docs``, ``n_tokens`` and ``start`` (global token offset).

    A null or empty text is written as just ``end_id``. Every row is written, including duplicates.
    Ties on id are broken by a hash of the text, and null ids sort last. Other columns are ignored,
    and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    get_encoder = tokenizer.for_tasks(spark)
    schema = to_arrow_schema(StructType.fromDDL(_FILES_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (file_system, base_path) = (
            TaskContext.get().partitionId(),
            get_target(),
        )
        encoded = _encode_batches(batches, get_encoder(), end_id, file_tokens)
        for file_number, documents in groupby(
            encoded, lambda document: document.file_number
        ):
            name = f"tokens-{partition_id:06d}-{file_number:04d}-{uuid.uuid4().hex[:12]}.zst"
            with file_system.open_output_stream(
                f"{base_path}/{name}", None, _BUFFER_BYTES
            ) as stream:
                file_stats = _write_file(FrameWriter(stream), documents)
            entry = {
                "part": partition_id,
                "number": file_number,
                "name": name,
                **file_stats,
            }
            yield pa.RecordBatch.from_pylist([entry], schema)

    token_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - col(
        "n_tokens"
    )
    with writing_to(spark, folder) as get_target:
        manifest = _sort_documents(
            docs.select(doc_id(), text_bytes()), order_seed
        ).mapInArrow(write_partition, _FILES_SCHEMA)
        manifest.withColumn("start", token_offset).drop("part", "number").write.parquet(
            f"{folder}/manifest"
        )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all documents, or only the frames for the given ``doc_ids``.

    Returns ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. A corrupt frame fails the job.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    file_system, base_path = resolve_executor_folder(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(_DOCUMENTS_SCHEMA))
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        min_id = col("first_id")
        max_id = col("last_id")
        id_array = lit(sorted(requested_ids)).cast("array<long>")
        manifest = manifest.where(exists(id_array, lambda x: x.between(min_id, max_id)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{base_path}/{entry['name']}") as raw:
                stream = (
                    io.BufferedReader(raw, _BUFFER_BYTES)
                    if requested_ids is None
                    else raw
                )
                for columns in _read_file(
                    FrameReader(stream), entry["start"], requested_ids
                ):
                    yield pa.RecordBatch.from_pydict(columns, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, _DOCUMENTS_SCHEMA
    )


def _sort_documents(df: DataFrame, seed: int | None) -> DataFrame:
    if seed is None:
        # Sorting on the source partition id lets a heavily duplicated row be split across tasks.
        tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
        df = df.withColumns(tiebreakers)
        sort_keys = [asc_nulls_last("doc_id"), *tiebreakers]
    else:
        row_counts = with_random_key(df).groupBy("draw", "doc_id", "text").count()
        copies = row_counts.withColumn("copy", explode(sequence(lit(1), "count")))
        shuffle_key = xxhash64(lit(seed), "draw", "copy", "text")
        df = copies.withColumn("place", shuffle_key)
        sort_keys = ["place", "doc_id"]
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, file_tokens: int
) -> Iterator[_EncodedDocuments]:
    dtype = np.promote_types(encoder.dtype, np.min_scalar_type(np.uint32(end_id)))
    total_tokens = 0
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for document_id, (start, end) in zip(chunk["doc_id"].to_pylist(), bounds):
            yield _EncodedDocuments(
                total_tokens // file_tokens, document_id, ids[start:end]
            )
            total_tokens += end - start + _DOCUMENT_TOKENS


def _write_file(writer: FrameWriter, documents: Iterable[_EncodedDocuments]) -> dict:
    doc_ids, n_tokens, id_bytes = [], 0, 0
    for document in documents:
        writer.add(document.ids.tobytes())
        doc_ids.append(document.doc_id)
        n_tokens = n_tokens + len(document.ids)
        id_bytes = document.ids.itemsize
    writer.finish(json.dumps({"id_bytes": id_bytes, "doc_ids": doc_ids}).encode())
    non_null_ids = [
        document_id for document_id in doc_ids if document_id is not None
    ] or [None]
    return dict(
        first_id=min(non_null_ids),
        last_id=max(non_null_ids),
        n_docs=len(doc_ids),
        n_tokens=n_tokens,
    )


def _read_file(
    reader: FrameReader, token_offset: int, requested_ids: frozenset[int] | None
) -> Iterator[dict]:
    metadata = json.loads(reader.metadata)
    doc_ids = metadata["doc_ids"]
    id_bytes = metadata["id_bytes"]
    token_counts = reader.sizes // id_bytes
    starts = token_offset + lengths_to_offsets(token_counts)
    frames = np.flatnonzero(
        [
            requested_ids is None or document_id in requested_ids
            for document_id in doc_ids
        ]
    )
    batch_starts = np.flatnonzero(
        run_start_mask(np.cumsum(reader.sizes[frames]) // _BUFFER_BYTES)
    )
    for frame_batch in np.split(frames, batch_starts)[1:]:
        token_arrays = (
            np.frombuffer(reader.content(frame), f"<u{id_bytes}")
            for frame in frame_batch
        )
        yield {
            "doc_id": [doc_ids[frame] for frame in frame_batch],
            "start": starts[frame_batch],
            "n_tokens": token_counts[frame_batch],
            "ids": [ids.astype("<u4").tobytes() for ids in token_arrays],
        }
