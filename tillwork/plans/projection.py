"""Avoid evaluating an expensive expression more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Like ``withColumn``, but downstream filters reuse the column instead of recomputing it.

    Predicate pushdown inlines the projected expression into the filter, re-evaluating it for every
    reference. Exploding a single-element array blocks pushdown for this column, while filters on
    other columns can still be pushed down to the scan.
    """
    return df.withColumn(name, expression).withColumn(name, F.explode(F.array(name)))
