"""Utilities for reading file streams and running streaming queries."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from time import monotonic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillwork.plans.skew import shuffle_partitions
from tillwork.session import temporary_setting
from tillwork.sources.folders import list_names, require_no_hidden_data
from tillwork.sources.keyed_table import KeyedTable
from tillwork.sources.tables import SCHEMAS

# Streaming state grows with the number of users and reads, so store it off-heap in RocksDB.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_SECONDS = 1
_CHECK_SECONDS = 300


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader with recursive file lookup."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession,
    source_folder: str,
    table_name: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Stream Parquet files from ``source_folder`` using the schema of ``table_name``."""
    return create_file_stream_reader(
        spark, SCHEMAS[table_name], files_per_batch
    ).parquet(source_folder)


def format_batch_tag(batch_id: int) -> str:
    """Return the tag that identifies a micro-batch's upsert."""
    return f"batch-{batch_id}"


def create_upsert_writer(totals_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Create a writer that upserts a streaming aggregation's updated rows in each micro-batch.

    The rows are totals rather than increments, so replaying a batch is idempotent.
    """
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, format_batch_tag(batch_id))
    )


def create_append_writer(df: DataFrame, output_folder: str) -> DataStreamWriter:
    """Create a Parquet append writer; Spark's file sink commits each batch exactly once."""
    return df.writeStream.format("parquet").option("path", output_folder)


def _require_checkpoint(
    spark: SparkSession, checkpoint_path: str, output_folders: Sequence[str]
) -> None:
    """Raise if output exists without a checkpoint, as the query would reprocess earlier batches."""
    if not list_names(spark, f"{checkpoint_path}/offsets"):
        for folder in output_folders:
            if set(list_names(spark, folder)) - {"_spark_metadata"}:
                raise RuntimeError(
                    f"{folder} has results but no checkpoint; use a new folder"
                )


def run_streaming_queries(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    source_folders: Sequence[str],
    output_folder: str,
    interval: str | None,
    state_partitions: int | None = None,
    side_outputs: Sequence[str] = (),
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run ``writers`` concurrently; each is keyed by its subfolder in ``output_folder``.

    Without a trigger ``interval``, the queries process all available files and stop. With one,
    such as ``"5 minutes"``, they keep polling. If any query fails, the others are stopped. The
    first run fixes the number of ``state_partitions`` (default: the session's shuffle partitions)
    and uses RocksDB unless the session configures a state store provider. ``settings`` are Spark
    config overrides that apply only to these queries.

    Raises an error if query output or ``side_outputs`` exist without a checkpoint, or if a source
    folder contains a data file that Spark would skip because its name marks it as hidden.
    """
    checkpoint_paths = {name: f"{output_folder}/checkpoints/{name}" for name in writers}
    for name, checkpoint_path in checkpoint_paths.items():
        output_folders = [
            f"{output_folder}/{folder}" for folder in (name, *side_outputs)
        ]
        _require_checkpoint(spark, checkpoint_path, output_folders)

    def validate_source_folders() -> float:
        for folder in source_folders:
            require_no_hidden_data(spark, folder)
        return monotonic() + _CHECK_SECONDS

    next_check_time = validate_source_folders()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    state_conf = {
        key: spark.conf.get(key, value) for key, value in STATE_STORE_SETTINGS.items()
    }
    state_conf["spark.sql.shuffle.partitions"] = state_partitions or shuffle_partitions(
        spark
    )
    with ExitStack() as query_stack:
        active_queries = []
        with ExitStack() as conf_stack:
            for key, value in {**state_conf, **(settings or {})}.items():
                conf_stack.enter_context(temporary_setting(spark, key, value))
            for name, writer in writers.items():
                checkpoint_path = checkpoint_paths[name]
                active_queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
                )
                query_stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
            if monotonic() > next_check_time:
                next_check_time = validate_source_folders()
