"""Read text files as DataFrames of numbered lines: ``file_name``, ``line_no`` and ``line``.

Spark reads a large file in many splits, whose starting line numbers are unknown. A first pass
counts the lines in each split; the second adds the resulting offsets to each line's position
within its split. The lines themselves are neither shuffled nor sorted.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.plans.joins import Lookup
from tillwork.session import temporary_setting
from tillwork.sources.folders import qualify_path, require_no_hidden_data

_SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
_SCHEME_AND_HOST = r"\A[^:/]+:(?://[^/]*)?"

# A large file may be stored in chunks, partitioned by file name and the chunk's first line number.
_PIECE_PATH = r"/file_name=([^/]+)/first_line=([0-9]+)/[^/]+\z"


@contextmanager
def open_lines(
    spark: SparkSession, path: str, line_end: str | None = None, in_pieces: bool = False
) -> Iterator[DataFrame]:
    """Yield the numbered lines of the UTF-8 files at ``path``, for use inside the ``with`` block.

    LF, CRLF and CR are all line separators unless ``line_end`` specifies one. A file whose name
    starts with ``_`` or ``.`` raises an error, unless it is a known marker. Spark sizes splits by
    the number of available cores, so that number is pinned for the block: both passes then get the
    same splits even if executors are added or removed.
    """
    require_no_hidden_data(spark, path)
    min_partitions = (
        spark.conf.get(_SPLIT_COUNT_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with temporary_setting(spark, _SPLIT_COUNT_SETTING, min_partitions):
        text_df = spark.read.text(path, lineSep=line_end, recursiveFileLookup=True)
        yield number_lines(with_origin(text_df), path, in_pieces)


def with_origin(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a batch or streaming text scan with its path and split offset."""
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame, folder: str, in_pieces: bool = False) -> DataFrame:
    """Add line numbers to the output of ``with_origin``, which must still be in read order.

    File names are paths relative to ``folder``. With ``in_pieces``, the folder has the layout
    written by ``restore_log``, and chunks get the name and line numbers of their original file.
    """
    root = re.sub(_SCHEME_AND_HOST, "", qualify_path(lines.sparkSession, folder))
    indexed_df = lines.withColumn("row_id", F.monotonically_increasing_id())
    split_id = F.xxhash64("path", "split_start").alias("split_id")
    file_window = Window.partitionBy("path").orderBy("split_start")
    lines_before = F.sum("length").over(file_window) - F.col("length")
    name, first_line = (
        _piece_origin(F.col("path")) if in_pieces else _file_origin(F.col("path"), root)
    )
    splits_df = (
        indexed_df.groupBy("path", "split_start")
        .agg(F.min("row_id").alias("first_id"), F.count("*").alias("length"))
        .select(
            split_id,
            "first_id",
            "length",
            name.alias("file_name"),
            (first_line + lines_before).alias("first_line"),
        )
    )
    joined_df = Lookup(splits_df, "split_id").join(
        indexed_df.select(split_id, "row_id", "line"), "left", spread_by=["row_id"]
    )
    offset = F.col("row_id") - F.col("first_id")
    line_no = F.when(
        (offset >= 0) & (offset < F.col("length")), F.col("first_line") + offset
    )
    split_error = F.raise_error(
        "The files changed, or were split anew, after their lines were counted"
    )
    return joined_df.select(
        "file_name", line_no.otherwise(split_error).alias("line_no"), "line"
    )


def _file_origin(path: Column, root: str) -> tuple[Column, Column]:
    decoded_path = _unescape(F.regexp_replace(path, _SCHEME_AND_HOST, ""))
    relative_path = F.when(
        decoded_path.startswith(root), F.substr(decoded_path, F.lit(len(root) + 1))
    )
    return relative_path.otherwise(F.substring_index(decoded_path, "/", -1)), F.lit(1)


def _piece_origin(path: Column) -> tuple[Column, Column]:
    name, first_line = (
        F.regexp_extract(_unescape(path), _PIECE_PATH, group) for group in (1, 2)
    )
    path_error = F.raise_error(
        F.concat(F.lit("Not a piece of a restored file: "), path)
    )
    return _unescape(name), F.coalesce(first_line.try_cast("long"), path_error)


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content."""
    return lines.filter(F.col("line_no") > 1)


def log_position() -> Column:
    """Return a sort key that orders the whole log by file name, then line number."""
    return F.struct("file_name", "line_no")


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's ``line_count`` and a ``checksum`` of its name and all its lines."""
    checksum = F.bit_xor(F.xxhash64("file_name", "line_no", "line"))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"), checksum.alias("checksum")
    )


def fingerprint(files_df: DataFrame) -> str:
    """Combine ``file_fingerprints`` into one ID that depends only on file names and contents."""
    line_count, checksum = files_df.agg(
        F.sum("line_count"), F.hex(F.bit_xor("checksum"))
    ).first()
    return f"{line_count or 0}-{checksum or 0}"


def write_lines(df: DataFrame, line: Column, folder: str) -> None:
    """Overwrite ``folder`` with text files containing one ``line`` per row."""
    df.select(line.cast("string")).write.mode("overwrite").text(folder)
