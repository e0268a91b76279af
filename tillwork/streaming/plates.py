"""Streaming job that maintains a vehicle registry from license plate reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.plates import is_valid_plate
from tillwork.operators.plates import plate_registry
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.keyed_table import KeyedTable
from tillwork.streaming.runner import (
    create_append_writer,
    run_streaming_queries,
    create_upsert_writer,
    read_table_stream,
)

_REGISTRY_SCHEMA = (
    "car_id string, number string, region string, "
    "read_count bigint, first_read_id bigint, last_read_id bigint"
)


def stream_plate_registry(
    spark: SparkSession,
    watched_folder: str,
    output_folder: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Validate plate reads as they arrive and maintain a registry of the valid plates.

    Writes ``registry``, and ``invalid`` for rejected reads. Duplicates can arrive arbitrarily late,
    so every read ID stays in the deduplication state; use the RocksDB state store for a long
    history.
    """
    require_no_overlap(spark, output_folder, watched_folder)
    registry = KeyedTable(
        spark, f"{output_folder}/registry", _REGISTRY_SCHEMA, ["car_id"]
    )
    reads = read_table_stream(spark, watched_folder, "plate_reads", files_per_batch)
    invalid_df = reads.filter(~is_valid_plate(F.col("car_id"))).dropDuplicates(
        ["read_id"]
    )
    writers = {
        "registry": create_upsert_writer(plate_registry(reads), registry),
        "invalid": create_append_writer(invalid_df, f"{output_folder}/invalid"),
    }
    run_streaming_queries(
        spark, writers, [watched_folder], output_folder, interval, state_partitions
    )
    return registry.read()
