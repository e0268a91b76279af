"""Quarantine invalid lines with their rejection reason instead of failing the job.

Every log decoder returns a ``status`` column, which is either ``ok`` or the rejection reason, and
keeps the raw ``line`` for rejected rows.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.plans.scratch import cached
from tillwork.sources.tables import write_table

OK = "ok"


def is_ok() -> Column:
    """Return whether a decoded line is valid."""
    return F.col("status") == OK


def line_if_rejected() -> Column:
    """Return the raw ``line`` for rejected rows only, which halves the size of the cached data."""
    return F.when(~is_ok(), F.col("line")).alias("line")


def split_rejects(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid records, and the rejected lines with their file, line number and status."""
    valid_df = decoded.filter(is_ok()).drop("status", "line")
    return valid_df, decoded.filter(~is_ok()).select(
        "file_name", "line_no", "status", "line"
    )


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """Return the records without quarantining: any invalid line fails the job that reads it."""
    error_message = F.format_string("%s, line %d: %s", "file_name", "line_no", "status")
    return decoded.filter(is_ok() | F.raise_error(error_message).isNull()).drop(
        "status", "line"
    )


@contextmanager
def good_records(
    decoded: DataFrame, rejected_folder: str, strict: bool = False
) -> Iterator[DataFrame]:
    """Overwrite ``rejected_folder`` with the rejected lines and yield the valid records.

    The input is cached inside the block, spilling to disk if needed, so each line is decoded only
    once. If ``strict``, an invalid line fails the job before anything is written.
    """
    with cached(decoded):
        if strict:
            fail_on_rejects(decoded).count()
        valid_df, rejected_df = split_rejects(decoded)
        write_table(rejected_df, rejected_folder)
        yield valid_df
