"""Time-ordered event analysis: visit-to-purchase matching and category change history."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.plans.ordering import Ranking
from tillwork.plans.scratch import checkpoint
from tillwork.plans.skew import find_hot_keys

VISIT_TYPES = ("view", "click")
PURCHASE = "purchase"
HOUR_MICROS = 3600 * 1_000_000


def is_purchase() -> Column:
    """Return whether an event is a purchase."""
    return F.col("event_type") == PURCHASE


def timed_events(events: DataFrame) -> DataFrame:
    """Return visits and purchases with a non-null user and timestamp.

    Adds ``micros``, the microseconds since the epoch with no time zone conversion.
    """
    elapsed = F.col("ts") - F.lit("1970-01-01").cast("timestamp_ntz")
    seconds = elapsed.cast("interval second").cast("decimal(19,6)")
    valid_events = events.dropna(subset=["user_id", "ts"])
    funnel_events = valid_events.filter(
        F.col("event_type").isin(*VISIT_TYPES, PURCHASE)
    )
    return funnel_events.withColumn("micros", (seconds * 1_000_000).cast("long"))


def with_next_purchase(events: DataFrame) -> DataFrame:
    """Add ``next``: the time, ID and value of the user's first strictly later purchase.

    ``events`` is the output of ``timed_events``. Ties are broken by lowest ID, then lowest value,
    nulls last. To limit skew, a hot user's events are partitioned by hour, falling back to the
    first purchase in a later hour when none follows in the same hour.
    """
    hour = F.call_function("div", F.col("micros"), F.lit(HOUR_MICROS))
    is_hot = find_hot_keys(events, "user_id").is_hot()
    sort_key = F.struct(
        "micros", "event_id", F.col("value").isNull().alias("unpriced"), "value"
    )
    rows = events.withColumns(
        {
            "_hour": F.when(is_hot, hour).otherwise(0),
            "_purchase": F.when(is_purchase(), sort_key),
        }
    )
    user_window = Window.partitionBy("user_id").orderBy(F.desc("_hour"))
    later_hours = user_window.rowsBetween(Window.unboundedPreceding, -1)
    later_purchases = (
        rows.filter(is_hot)
        .groupBy("user_id", "_hour")
        .agg(F.min("_purchase").alias("_purchase"))
        .select(
            "user_id", "_hour", F.min("_purchase").over(later_hours).alias("_carried")
        )
    )
    hour_window = Window.partitionBy("user_id", "_hour").orderBy(F.desc("micros"))
    next_in_hour = F.min("_purchase").over(
        hour_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn("_in_hour", next_in_hour)
        .join(later_purchases, ["user_id", "_hour"], "left")
        .select(*events.columns, F.coalesce("_in_hour", "_carried").alias("next"))
    )


def timed_funnel(events: DataFrame) -> DataFrame:
    """Return each visit followed by a purchase, with that purchase and the time to conversion."""
    enriched_df = with_next_purchase(timed_events(events))
    return enriched_df.filter(~is_purchase() & F.col("next").isNotNull()).select(
        "event_id",
        "user_id",
        "event_type",
        F.col("next.event_id").alias("purchase_id"),
        F.col("next.value").alias("purchase_value"),
        (F.col("next.micros") - F.col("micros")).alias("wait_micros"),
    )


def category_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's purchase category, with ``seq`` validity ranges.

    Most users are handled by a window with a single shuffle. Hot users are self-joined on row
    number instead, which takes more shuffles but distributes their rows across all tasks.
    """
    valid_df = purchases.filter(F.col("user_id").isNotNull()).select(
        "user_id", "seq", "category"
    )
    is_hot = find_hot_keys(valid_df, "user_id").is_hot()
    cold_df = _build_versions(valid_df.filter(~is_hot), _with_neighbour_by_window)
    return cold_df.unionByName(
        _build_versions(valid_df.filter(is_hot), _with_neighbour_by_row_number)
    )


def _build_versions(
    purchases: DataFrame, with_neighbour: Callable[..., DataFrame]
) -> DataFrame:
    """Collapse consecutive same-category purchases into versions, each valid until the next."""
    row_no = F.col("row_no")
    changes = (
        with_neighbour(purchases, -1, previous="category")
        .filter((row_no == 1) | ~F.col("category").eqNullSafe(F.col("previous")))
        .select(
            "user_id",
            "category",
            "seq",
            (F.col("group_total") - row_no + 1).alias("to_come"),
        )
    )
    return with_neighbour(changes, 1, valid_to="seq", later="to_come").select(
        "user_id",
        row_no.alias("version_no"),
        "category",
        F.col("seq").alias("valid_from"),
        "valid_to",
        (F.col("to_come") - F.coalesce("later", F.lit(0))).alias("purchase_count"),
    )


def _with_neighbour_by_window(rows: DataFrame, step: int, **copied: str) -> DataFrame:
    """Add per-user ``row_no``, ``group_total`` and the lead of each ``copied`` column by ``step``."""
    user_window = Window.partitionBy("user_id").orderBy("seq")
    full_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        F.row_number().over(user_window).cast("long").alias("row_no"),
        F.count("*").over(full_window).alias("group_total"),
        *(
            F.lead(column, step).over(user_window).alias(name)
            for name, column in copied.items()
        ),
    )


def _with_neighbour_by_row_number(
    rows: DataFrame, step: int, **copied: str
) -> DataFrame:
    """Like ``_with_neighbour_by_window``, but self-joins to handle users too large for one task."""
    numbered_df = Ranking(checkpoint(rows), ["seq"], within=["user_id"]).numbered()
    join_keys = ["user_id", "row_no"]
    neighbours = numbered_df.select("user_id", F.col("row_no") - step, *copied.values())
    return numbered_df.join(neighbours.toDF(*join_keys, *copied), join_keys, "left")


def lookup_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Return each user's category as of ``seq`` (inclusive) from a ``category_history`` result."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > seq)
    return history.filter((F.col("valid_from") <= seq) & still_valid).select(
        "user_id", "category"
    )
