"""Common column expressions shared by all jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(text: Column) -> Column:
    """Check that ``text`` is neither null nor empty. Whitespace is non-empty. Never null."""
    return text.isNotNull() & (text != "")


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 for a group with no values. Decimal input gives an exact sum."""
    return F.coalesce(F.sum(amount), F.lit(0))


def most_frequent(value: Column, count: Column, tie_break: Column) -> Column:
    """Return the non-null ``value`` with the highest ``count`` across pre-aggregated rows.

    Ties go to the lowest ``tie_break``, so the result does not depend on partitioning.
    """
    sort_key = F.struct((-count).alias("rarity"), tie_break.alias("tie_break"))
    return F.min_by(value, F.when(value.isNotNull(), sort_key))
