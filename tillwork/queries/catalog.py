"""Registry of queries by name, and a job that saves a query's result."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwork.queries import (
    branches,
    customers,
    dates,
    funnel,
    logs,
    plates,
    revenue,
    text,
    timeline,
    traffic,
)
from tillwork.sources.folders import require_no_overlap
from tillwork.sources.tables import write_table

_MODULES = (
    funnel,
    timeline,
    logs,
    traffic,
    customers,
    revenue,
    branches,
    dates,
    plates,
    text,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for the query ``name``, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)


def save_query(
    spark: SparkSession, name: str, data_dir: str, output_folder: str
) -> DataFrame:
    """Run a query on a directory of tables and write a Parquet table named after the query."""
    if name not in QUERIES:
        raise ValueError(f"Unknown query {name!r}; choose from {', '.join(QUERIES)}")
    require_no_overlap(spark, output_folder, data_dir)
    return write_table(QUERIES[name](spark, data_dir), f"{output_folder}/{name}")
