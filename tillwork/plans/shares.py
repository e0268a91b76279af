"""Compute each row's share of its group total without shuffling the group into one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.plans.joins import Lookup
from tillwork.plans.scratch import checkpoint


def with_share(df: DataFrame, amount_col: str, within: str, name: str) -> DataFrame:
    """Add column ``name``: ``amount_col`` divided by its total for the row's ``within`` group.

    The share is null where the total is 0. Rows with a null group key are dropped.
    """
    df = checkpoint(df)
    totals = Lookup(df.groupBy(within).agg(F.sum(amount_col).alias("_total")), within)
    share = F.try_divide(amount_col, "_total")
    return totals.join(df, "inner", df.columns).select(*df.columns, share.alias(name))
