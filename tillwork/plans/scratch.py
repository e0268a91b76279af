"""Checkpointing and caching of intermediate results. Checkpoints survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below the one that the cluster names in ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder that ends with the
    process. A cluster without it is an error, as executors couldn't see each other's files.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if active_dir is None or (
        conf_dir and normpath(urlparse(conf_dir).path or "/") not in active_dir
    ):
        sc.setCheckpointDir(conf_dir or _create_temp_folder(sc.master))
    return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillwork-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
