"""Read and write files listed in a DataFrame directly on the executors.

Spark's file sources need all paths before the job starts, fail on a missing file and skip names
that start with ``_`` or ``.``. Here the list stays a DataFrame of ``file_name`` and ``path``, and
tasks access the files through Arrow's local, HDFS, S3 and GCS file systems.
"""

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.plans.skew import repartition_across_tasks
from tillwork.sources.folders import qualify_path

RANGE_BYTES = 32 * 1024 * 1024
NOT_FOUND = "file not found"

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_CONNECTIONS: dict[str, tuple[fs.FileSystem, str]] = {}

# Pickle this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_file_list(spark: SparkSession, list_path: str, base_folder: str) -> DataFrame:
    """Read a list of file names, one per line, resolving relative names against ``base_folder``."""
    name = F.col("value")
    is_absolute = name.rlike(r"\A(?:[a-z][a-z0-9]*:)?/")
    path = F.when(is_absolute, name).otherwise(F.concat(F.lit(f"{base_folder}/"), name))
    names_df = spark.read.text(list_path).filter(name != "")
    return names_df.select(name.alias("file_name"), path.alias("path"))


def resolve_paths(path: Column, working_folder: str) -> Column:
    """Resolve ``path`` to a URI against the fully qualified ``working_folder``, as Hadoop does."""
    root = working_folder.removesuffix(_URI.fullmatch(working_folder)["path"])
    prefix = F.when(path.startswith("/"), root).otherwise(working_folder)
    return F.when(path.rlike(r"\A[a-z][a-z0-9]*:/"), path).otherwise(
        F.concat(prefix, path)
    )


def count_lines(file_list: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``found``, ``newline_count`` and ``line_count`` for each listed UTF-8 file.

    A missing or unreadable file gets an ``error`` instead of counts. Paths without a scheme use
    the cluster's default file system. Files are split into byte ranges that are counted separately,
    so a large file is processed by many tasks. Splitting at any offset is safe, because in UTF-8
    the LF byte is never part of another character.
    """
    path = resolve_paths(
        F.col("path"), qualify_path(file_list.sparkSession, ".")
    ).alias("path")
    files_df = repartition_across_tasks(
        file_list.select("file_name", path), "path"
    ).distinct()
    sizes_df = files_df.mapInArrow(
        _add_sizes, "file_name string, path string, size long, error string"
    )
    last_byte = F.greatest(F.col("size") - 1, F.lit(0))
    ranges_df = sizes_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_byte, F.lit(range_bytes)))
    ).withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(range_bytes)))
    counts_df = repartition_across_tasks(ranges_df, "path", "start").mapInArrow(
        _add_counts, "file_name string, newlines long, unfinished long, error string"
    )
    found = F.bool_and(F.col("error").isNull())
    return counts_df.groupBy("file_name").agg(
        found.alias("found"),
        F.when(found, F.sum("newlines")).alias("newline_count"),
        F.when(found, F.sum("newlines") + F.sum("unfinished")).alias("line_count"),
        F.min("error").alias("error"),
    )


def write_files(contents_df: DataFrame) -> None:
    """Write the ``file_text`` of each row to its ``path`` as UTF-8. Tasks are safe to retry."""
    written_df = contents_df.select("path", "file_text").mapInArrow(
        _write_texts, "path string"
    )
    written_df.write.format("noop").mode("append").save()


def _get_fs_and_path(location: str) -> tuple[fs.FileSystem, str]:
    uri = _URI.fullmatch(location)
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else location
    scheme = "s3" if uri["scheme"] == "s3a" else uri["scheme"]
    root = f"{scheme}://{uri['host'] or 'default'}/"
    if root not in _CONNECTIONS:
        _CONNECTIONS[root] = fs.FileSystem.from_uri(root)
    file_system, prefix = _CONNECTIONS[root]
    return file_system, prefix.rstrip("/") + uri["path"]


def _error_message(error: Exception) -> str:
    return NOT_FOUND if isinstance(error, FileNotFoundError) else str(error)


def _get_file_size(location: str | None) -> tuple[int | None, str | None]:
    """Return ``(size, None)`` for a file, or ``(None, error message)`` on failure."""
    try:
        file_system, path = _get_fs_and_path(location or "")
        info = file_system.get_file_info(path)
    except (OSError, pa.ArrowException) as error:
        return None, _error_message(error)
    return (info.size, None) if info.is_file else (None, NOT_FOUND)


def _add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        sizes, errors = zip(*map(_get_file_size, batch["path"].to_pylist()))
        batch = batch.append_column("size", pa.array(sizes, pa.int64()))
        yield batch.append_column("error", pa.array(errors, pa.string()))


def _count_newlines(piece: dict) -> tuple[int, int, str | None]:
    """Return ``(LF count, unterminated, error)`` for one byte range.

    ``unterminated`` is 1 if the file ends in this range without a trailing LF, and 0 otherwise.
    """
    if piece["error"]:
        return 0, 0, piece["error"]
    try:
        file_system, path = _get_fs_and_path(piece["path"])
        with file_system.open_input_file(path) as file:
            content = file.read_at(piece["length"], piece["start"])
    except (OSError, pa.ArrowException) as error:
        return 0, 0, _error_message(error)
    is_last = piece["start"] + piece["length"] == piece["size"]
    return content.count(b"\n"), int(is_last and content[-1:] not in (b"", b"\n")), None


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        newlines, unterminated, errors = zip(*map(_count_newlines, batch.to_pylist()))
        counts = {
            "file_name": batch["file_name"],
            "newlines": newlines,
            "unfinished": unterminated,
        }
        yield pa.record_batch(counts).append_column(
            "error", pa.array(errors, pa.string())
        )


def _write_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location, text in zip(batch["path"], batch["file_text"]):
            file_system, path = _get_fs_and_path(location.as_py())
            with file_system.open_output_stream(path, compression=None) as file:
                file.write(text.as_buffer())
        yield batch.select(["path"])
