"""Column expressions and intermediate table helpers shared by the corpus operators."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwork.plans.scratch import new_scratch_path
from tillwork.session import temporary_setting

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SALT_GROWTH_FACTOR = 32
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage, clean up their shuffle files and read them back.

    A materialized table survives executor loss. Spark also knows its size, so joins broadcast it
    only if it is small; otherwise adaptive query execution can split skewed join keys.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def prepare_shuffle_hash_side(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow side of a join and hint it as the shuffle hash build side.

    This avoids a broadcast at any size and avoids sorting the texts or probes on the other side.
    """
    return store(rows, label).hint("shuffle_hash")


def make_broadcast_table(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a broadcast DataFrame without starting a Python worker.

    The caller must bound the number of ``rows``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return F.broadcast(spark.createDataFrame(table))


def text_or_empty(column: str) -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Return ``column`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key to identify and sort documents despite duplicate or null ids. Nulls sort last."""
    return F.struct(
        F.col(id_col).isNull().alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def row_hash(row: Column | str) -> Column:
    """Hash a struct with any field types, for use as a final sort tiebreaker."""
    return F.xxhash64(F.struct(row).cast("string"))


def filter_candidate_buckets(entries_df: DataFrame) -> DataFrame:
    """Keep buckets with multiple entries, at least one ``listed``, and add the bucket ``size``."""
    buckets_df = (
        entries_df.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.max("listed").alias("has_listed"))
        .where((F.col("size") > 1) & F.col("has_listed"))
        .select("bucket", "size")
    )
    return store(
        entries_df.join(prepare_shuffle_hash_side(buckets_df, "buckets"), "bucket"),
        "entries",
    )


def salt_count(rows_per_salt: int) -> Column:
    """Return the number of salts for a bucket with ``size`` entries.

    Each salt replicates the bucket, so once there are many, the rows per salt grow to a fixed
    multiple of ``rows_per_salt`` before more salts are added.
    """
    base_count, scaled_count = (
        F.ceil(F.col("size") / rows)
        for rows in (rows_per_salt, _SALT_GROWTH_FACTOR * rows_per_salt)
    )
    return F.greatest(F.least(base_count, F.lit(_SALT_GROWTH_FACTOR)), scaled_count)
