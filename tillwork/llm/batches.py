"""Helpers for running NumPy code on the Arrow batches of a DataFrame."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to local workers' ``PYTHONPATH``. Remote workers need ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])


def _release_memory() -> None:
    """Release unused Arrow memory so an idle Python worker does not starve the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, handling worker import paths and memory cleanup."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def map_texts(
    text: Column, func: Callable[[Iterator[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of UTF-8 encoded text, treating null as empty."""

    def wrapper(texts: pa.Array) -> pa.Array:
        results = func(text or b"" for text in values(texts))
        _release_memory()
        return results

    _add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(wrapper, return_type)(text.cast("string").cast("binary"))


def values(column: pa.Array) -> Iterator:
    """Iterate lazily over a column's values to avoid copying a whole batch of long texts."""
    return (value.as_py() for value in column)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of about ``target_rows`` rows without splitting any key.

    The input must be sorted by ``key``, and the caller must bound the number of rows per key.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start)
            buffer = table.slice(last_group_start).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
