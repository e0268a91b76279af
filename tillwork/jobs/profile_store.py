"""Stored customer profiles, updated incrementally without reprocessing historical orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.customers import (
    PAYMENT_TOTAL_KEYS,
    merge_payment_totals,
    aggregate_payment_totals,
    build_profiles,
)
from tillwork.plans.scratch import cached
from tillwork.sources.keyed_table import KeyedTable, require_in_sync
from tillwork.sources.lines import log_position

_SPEND_FIELDS = (
    "order_count bigint, total_spend decimal(28,2), addon_spend decimal(28,2)"
)
_PROFILE_SCHEMA = f"customer_id bigint, {_SPEND_FIELDS}, preferred_payment string"
_TALLY_SCHEMA = (
    f"customer_id bigint, payment_method string, {_SPEND_FIELDS}, "
    "first_seen struct<delivery: bigint, file_name: string, place: bigint>"
)


def profile_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the ``profiles`` table under ``folder``, which has one row per customer."""
    return KeyedTable(spark, f"{folder}/profiles", _PROFILE_SCHEMA, ["customer_id"])


class ProfileStore:
    """Maintains ``profiles`` and the totals per payment method (``tallies``) it is derived from.

    Profiles can't be merged without the totals, because another payment method may overtake the
    preferred one. Orders with a ``seq`` sort before all exports, and exports sort in merge order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tallies = KeyedTable(
            spark, f"{folder}/tallies", _TALLY_SCHEMA, PAYMENT_TOTAL_KEYS
        )
        self.profiles = profile_table(spark, folder)

    def replace(self, orders: DataFrame) -> None:
        """Rebuild both tables from orders that have a ``seq`` column."""
        self.tallies.replace(_tallies_with_position(orders))
        self.profiles.replace(build_profiles(self.tallies.read()))

    def merge_export(self, orders: DataFrame, tag: str) -> None:
        """Merge an export's decoded orders, unless ``tag`` has already been merged."""
        first_seen = F.col("first_seen")
        position = _record_position(
            self.tallies.version + 1, first_seen["file_name"], first_seen["line_no"]
        )
        self._merge(
            aggregate_payment_totals(orders, log_position()).withColumn(
                "first_seen", position
            ),
            tag,
        )

    def _merge(self, new_totals: DataFrame, tag: str) -> None:
        require_in_sync(tag, self.tallies, self.profiles)
        if tag not in self.tallies.tags:
            # Write all totals of affected customers so profiles can be built from the change set.
            with cached(new_totals):
                existing_totals = self.tallies.read_matching(new_totals, "customer_id")
                self.tallies.upsert(
                    merge_payment_totals(existing_totals.unionByName(new_totals)), tag
                )
        if tag not in self.profiles.tags:
            self.profiles.upsert(build_profiles(self.tallies.changes(tag)), tag)


def _record_position(delivery_no: int, file_name: Column, record_no: Column) -> Column:
    return F.struct(
        F.lit(delivery_no).cast("long").alias("delivery"),
        file_name.alias("file_name"),
        record_no.alias("place"),
    )


def _tallies_with_position(orders: DataFrame) -> DataFrame:
    position = _record_position(0, F.lit(""), F.col("first_seen"))
    return aggregate_payment_totals(orders, "seq").withColumn("first_seen", position)
