"""Read and write the raw store as plain files: ``<root>/<source_id>/<file_name>``.

Spark's built-in file sources list all files in one process and skip empty ones, but an empty file
can be the selected snapshot. Here, executors list the source directories and files are read only
after filtering, so selecting by name never opens older snapshots. Names are used verbatim, and only
if they are safe as a single path segment.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length

from spreadloom.errors import MissingDataError
from spreadloom.operators.snapshots import FILE_KEYS, choose_files
from spreadloom.shared import spool
from spreadloom.sources.errands import flat_map_rows
from spreadloom.sources.task_folders import resolve_executor_folder, writing_to

_LISTING_SCHEMA = "source_id string, file_name string, modified_at timestamp_ntz"
_WRITE_RESULT_SCHEMA = (
    "source_id string, file_name string, status string, n_bytes long, sha256 string"
)
_MAX_NAME_BYTES = 255


def list_sources(spark: SparkSession, root: str) -> DataFrame:
    """List the ``source_id`` of every directory under the root, using one executor task.

    Listing a single directory cannot be parallelized. A catalog's IDs, if available, avoid it.
    """
    file_system, base_path = resolve_executor_folder(spark, root)
    if file_system.get_file_info(base_path).type != fs.FileType.Directory:
        raise MissingDataError(f"there is no raw store at {root}")

    def list_root(_: int) -> Iterator[tuple]:
        entries = file_system.get_file_info(fs.FileSelector(base_path))
        return ((entry.base_name,) for entry in entries if not entry.is_file)

    return flat_map_rows(
        spark.range(1, numPartitions=1), list_root, "source_id string", tasks=1
    )


def list_files(sources: DataFrame, root: str) -> DataFrame:
    """List file names and modification times per source, skipping sources with no directory."""
    file_system, base_path = resolve_executor_folder(sources.sparkSession, root)

    def list_source_dir(source_id: str) -> list[tuple]:
        selector = fs.FileSelector(f"{base_path}/{source_id}", allow_not_found=True)
        return [
            (source_id, entry.base_name, entry.mtime.replace(tzinfo=None))
            for entry in file_system.get_file_info(selector)
            if entry.is_file
        ]

    source_ids = (
        sources.select("source_id").filter(_is_safe_name("source_id")).distinct()
    )
    return flat_map_rows(source_ids, list_source_dir, _LISTING_SCHEMA)


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the unmodified contents of each listed file."""
    file_system, base_path = resolve_executor_folder(listing.sparkSession, root)

    def read_file(source_id: str, file_name: str, modified_at: datetime) -> list[tuple]:
        with file_system.open_input_file(
            f"{base_path}/{source_id}/{file_name}"
        ) as stream:
            return [(source_id, file_name, modified_at, stream.read())]

    metadata_df = listing.select("source_id", "file_name", "modified_at")
    files = flat_map_rows(metadata_df, read_file, f"{_LISTING_SCHEMA}, content binary")
    return files.select(
        "source_id", "file_name", col("content").cast("string"), "modified_at"
    )


def read_selected_files(sources: DataFrame, root: str) -> DataFrame:
    """Read the selected snapshot file for each source without opening any others."""
    return read_files(choose_files(list_files(sources, root)), root)


def write_files(files: DataFrame, root: str) -> DataFrame:
    """Write each row's content unchanged to a file, overwriting any file with the same name.

    Returns each file's ``status``: ``written``, with ``n_bytes`` and ``sha256`` computed by reading
    it back, or ``refused`` if a name allows path traversal or is not portable. Each file is written
    atomically via a rename. Other files under the root are left untouched.
    """
    is_safe = _is_safe_name("source_id") & _is_safe_name("file_name")
    valid_df = files.filter(is_safe).select(*FILE_KEYS, col("content").cast("binary"))
    with writing_to(files.sparkSession, root) as get_output_folder:

        def write_file(source_id: str, file_name: str, content: bytes) -> list[tuple]:
            file_system, base = get_output_folder()
            tmp_path = f"{base}/.{uuid.uuid4().hex}.tmp"
            path = f"{base}/{source_id}/{file_name}"
            file_system.create_dir(f"{base}/{source_id}")
            with file_system.open_output_stream(tmp_path, compression=None) as stream:
                stream.write(content)
            file_system.move(tmp_path, path)
            with file_system.open_input_file(path) as stream:
                stored_content = stream.read()
            checksum = hashlib.sha256(stored_content).hexdigest()
            return [(source_id, file_name, "written", len(stored_content), checksum)]

        written_df = spool(
            flat_map_rows(valid_df, write_file, _WRITE_RESULT_SCHEMA), "raw-export"
        )
    rejected_df = files.filter(~is_safe).select(
        *FILE_KEYS, lit("refused").alias("status")
    )
    return written_df.unionByName(rejected_df, allowMissingColumns=True)


def _is_safe_name(column: str) -> Column:
    name = coalesce(column, lit(""))
    is_valid_segment = ~name.isin("", ".", "..") & ~name.rlike(r"[/\\:\x00-\x1F\x7F]")
    return is_valid_segment & (octet_length(name) <= _MAX_NAME_BYTES)
