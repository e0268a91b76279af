"""Incremental updates of stored tables from newly delivered log files.

A ``store_`` job performs the initial full load. Each delivery is then applied without reprocessing
history. Deliveries are identified by a fingerprint of their lines and are idempotent: reapplying
one changes nothing and returns the original result. Files from earlier deliveries are skipped, so
a growing landing folder can be processed repeatedly. Every write is atomic, and an interrupted run
is recovered by rerunning it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.jobs.profile_store import ProfileStore
from tillwork.operators.funnel import (
    filter_buyers,
    funnel,
    get_funnel_changes,
    get_lookup_changes,
    purchase_lookup,
)
from tillwork.plans.joins import Lookup
from tillwork.plans.projection import with_computed
from tillwork.plans.scratch import cached, checkpoint
from tillwork.sources.folders import list_names
from tillwork.sources.keyed_table import KeyedTable, require_in_sync
from tillwork.sources.lines import file_fingerprints, fingerprint, log_position
from tillwork.sources.order_export import decode_orders
from tillwork.sources.purchase_log import decode_purchases
from tillwork.sources.rejects import good_records
from tillwork.sources.tables import write_table


class _Delivery:
    """A batch of files, each identified by name and content. ``tag`` identifies the batch."""

    def __init__(self, lines: DataFrame, store_folder: str):
        self._lines = lines
        self._files = checkpoint(file_fingerprints(lines))
        self._receipts = f"{store_folder}/delivered"
        self.tag = fingerprint(self._files)
        self.rejected_folder = f"{store_folder}/rejected/delivery={self.tag}"

    def unseen_lines(self, table: KeyedTable) -> DataFrame:
        """Write the delivery's manifest and return the lines of files not yet applied to ``table``.

        A manifest takes effect only once the table has its tag, so an interrupted run never causes
        files to be skipped.
        """
        spark = self._lines.sparkSession
        write_table(self._files, f"{self._receipts}/{self.tag}")
        applied_tags = set(list_names(spark, self._receipts)) & set(table.tags)
        if not applied_tags:
            return self._lines
        manifest_folders = (f"{self._receipts}/{tag}" for tag in applied_tags)
        processed_files = spark.read.schema(self._files.schema).parquet(
            *manifest_folders
        )
        new_files = Lookup(
            self._files.subtract(processed_files).select("file_name"), "file_name"
        )
        lines = new_files.join(self._lines, "inner", spread_by=["line_no"])
        # Header checks filter on line number and must not be pushed down to the skipped files.
        return with_computed(lines, "line_no", F.col("line_no"))


def lookup_table(spark: SparkSession, store_folder: str) -> KeyedTable:
    """Return the table that stores each user's latest category."""
    schema = "user_id string, category string"
    return KeyedTable(spark, f"{store_folder}/lookup", schema, ["user_id"])


def funnel_table(spark: SparkSession, store_folder: str) -> KeyedTable:
    """Return the funnel table, which has one row per buyer visit."""
    schema = "seq bigint, user_id string, source string, category string"
    return KeyedTable(spark, f"{store_folder}/funnel", schema, ["seq"])


def store_lookup(purchases: DataFrame, store_folder: str) -> DataFrame:
    """Initialize the purchase lookup that later deliveries update. Writes ``lookup``."""
    lookup = lookup_table(purchases.sparkSession, store_folder)
    lookup.replace(purchase_lookup(purchases))
    return lookup.read()


def upsert_lookup(purchase_lines: DataFrame, store_folder: str) -> DataFrame:
    """Upsert delivered purchase log lines: insert new users and update existing ones.

    Writes to ``lookup``, ``delivered`` and ``rejected``. Returns every user with ``category``,
    ``old_category`` and the ``change``: ``inserted``, ``updated`` or ``unchanged``.
    """
    lookup = lookup_table(purchase_lines.sparkSession, store_folder)
    delivery = _Delivery(purchase_lines, store_folder)
    changes = _apply_purchases(lookup, delivery)
    unchanged = lookup.read(before=delivery.tag).join(changes, "user_id", "left_anti")
    return changes.unionByName(
        unchanged.withColumns(
            {"old_category": F.col("category"), "change": F.lit("unchanged")}
        )
    )


def _apply_purchases(lookup: KeyedTable, delivery: _Delivery) -> DataFrame:
    if delivery.tag not in lookup.tags:
        decoded = decode_purchases(delivery.unseen_lines(lookup))
        with (
            good_records(decoded, delivery.rejected_folder) as purchases,
            cached(purchase_lookup(purchases, log_position())) as incoming,
        ):
            existing = lookup.read_matching(incoming, "user_id")
            lookup.upsert(get_lookup_changes(existing, incoming), delivery.tag)
    return lookup.changes(delivery.tag)


def store_funnel(
    visits: DataFrame, purchases: DataFrame, store_folder: str
) -> DataFrame:
    """Initialize the funnel that later deliveries refresh. Writes ``lookup`` and ``funnel``."""
    buyers = Lookup(filter_buyers(store_lookup(purchases, store_folder)), "user_id")
    stored_funnel = funnel_table(visits.sparkSession, store_folder)
    stored_funnel.replace(funnel(visits, buyers))
    return stored_funnel.read()


def refresh_funnel(
    visits: DataFrame, purchase_lines: DataFrame, store_folder: str
) -> DataFrame:
    """Incrementally update the stored funnel from delivered purchase log lines.

    Writes to ``lookup``, ``funnel``, ``delivered`` and ``rejected``. Only the visits of users whose
    category changed are written; they are returned with their ``change``.
    """
    lookup = lookup_table(visits.sparkSession, store_folder)
    stored_funnel = funnel_table(visits.sparkSession, store_folder)
    delivery = _Delivery(purchase_lines, store_folder)
    require_in_sync(delivery.tag, lookup, stored_funnel)
    changed_users = _apply_purchases(lookup, delivery)
    if delivery.tag not in stored_funnel.tags:
        changes = get_funnel_changes(visits, changed_users).withColumn(
            "category", F.col("new_category")
        )
        stored_funnel.upsert(
            changes, delivery.tag, delete_if=F.col("change") == "delete"
        )
    return stored_funnel.changes(delivery.tag).drop("category")


def store_profiles(shop_orders: DataFrame, store_folder: str) -> DataFrame:
    """Initialize the profiles that later exports merge into. Writes ``profiles``, ``tallies``."""
    store = ProfileStore(shop_orders.sparkSession, store_folder)
    store.replace(shop_orders)
    return store.profiles.read()


def merge_profiles(export_lines: DataFrame, store_folder: str) -> DataFrame:
    """Merge delivered order export lines into the stored customer profiles.

    Writes to ``profiles``, ``tallies``, ``delivered`` and ``rejected``. Returns every profile with
    its ``change``: ``inserted``, ``updated`` or ``unchanged``.
    """
    store = ProfileStore(export_lines.sparkSession, store_folder)
    delivery = _Delivery(export_lines, store_folder)
    if delivery.tag not in store.profiles.tags:
        decoded = decode_orders(delivery.unseen_lines(store.profiles))
        with good_records(decoded, delivery.rejected_folder) as orders:
            store.merge_export(orders, delivery.tag)
    previous = store.profiles.read(before=delivery.tag)
    merged = store.profiles.changes(delivery.tag)
    existing = previous.select("customer_id", F.lit("updated").alias("change"))
    changed = merged.join(existing, "customer_id", "left").fillna("inserted", "change")
    unchanged = previous.join(merged, "customer_id", "left_anti")
    return changed.unionByName(unchanged.withColumn("change", F.lit("unchanged")))
