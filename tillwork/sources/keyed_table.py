"""Upserts on plain Parquet, for clusters without a transactional table format.

Every write goes to a new folder and is committed by creating an empty marker file of the same
name. An interrupted write therefore leaves the table unchanged, and nothing is ever overwritten.
An upsert stores only the changed rows as a new layer, and layers are merged on read. Compaction
is size-tiered, so small upserts don't trigger a rewrite of a large table.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwork.plans.joins import broadcast_if_small
from tillwork.sources.folders import create_marker, folder_bytes, list_names

# Above MAX_LAYERS, the newest layers are compacted to keep reads cheap. An older layer is included
# if the combined size of the newer ones is at least MERGE_SHARE of its size in bytes.
MAX_LAYERS = 12
MERGE_SHARE = 0.5

_LOAD, _UPSERT, _COPY = "load", "upsert", "copy"


class _Commit(NamedTuple):
    name: str
    version: int
    kind: str
    tag: str

    @classmethod
    def parse(cls, name: str) -> "_Commit":
        version, kind, _, tag = name.split("-", 3)
        return cls(name, int(version), kind, unquote(tag))


class KeyedTable:
    """A Parquet table with primary key ``keys``, supporting a single writer and multiple readers.

    Each upsert has a tag, such as a delivery fingerprint or a batch ID, so a retry can detect that
    it was already applied. An instance sees the commits that existed when it was created, plus
    its own.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._commits = [
            _Commit.parse(name) for name in list_names(spark, f"{folder}/commits")
        ]

    @property
    def version(self) -> int:
        """The version of the latest commit, or 0 if the table has never been written."""
        return self._commits[-1].version if self._commits else 0

    @property
    def tags(self) -> list[str]:
        """The tags of the upserts since the table was last replaced, oldest first."""
        last_load_index = max(
            (i for i, commit in enumerate(self._commits) if commit.kind == _LOAD),
            default=0,
        )
        return [
            commit.tag
            for commit in self._commits[last_load_index:]
            if commit.kind == _UPSERT
        ]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one before the upsert tagged ``before`` if it exists.

        As long as the upserts are small, the anti join does not shuffle the base layer.
        """
        layers = self._layers(before)
        df, upserts = self._scan(layers[:1]), layers[1:]
        if upserts:
            changes_df = self._scan(upserts)
            join_condition = [df[key].eqNullSafe(changes_df[key]) for key in self._keys]
            latest_df = self._newest(changes_df) if len(upserts) > 1 else changes_df
            df = df.join(changes_df, join_condition, "left_anti").unionByName(latest_df)
        return self._live(df)

    def read_matching(
        self, keys_df: DataFrame, *keys: str, before: str | None = None
    ) -> DataFrame:
        """Like ``read``, but return only the rows that match ``keys_df`` on ``keys``.

        ``keys`` must be a subset of the table's keys, and ``keys_df`` should be cached. Small key
        sets are broadcast, so a small batch doesn't shuffle a large table.
        """
        versions_df = self._scan(self._layers(before))
        lookup_df = broadcast_if_small(keys_df.select(F.struct(*keys).alias("_sought")))
        join_condition = [F.col(key).eqNullSafe(F.col("_sought")[key]) for key in keys]
        return self._live(
            self._newest(versions_df.join(lookup_df, join_condition, "left_semi"))
        )

    def changes(self, tag: str) -> DataFrame:
        """Return the rows passed to the upsert tagged ``tag``, with all their columns."""
        commit = self._commits[self._place(tag)]
        return self._spark.read.parquet(self._data(commit.name)).drop(
            "_version", "_deleted"
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df`` and reset the applied upsert tags."""
        self._commit(df, _LOAD)

    def upsert(self, df: DataFrame, tag: str, delete_if: Column | None = None) -> None:
        """Upsert ``df``, which must be unique by key, deleting rows that match ``delete_if``."""
        if len(self._layers()) > MAX_LAYERS:
            self._merge_newest_layers()
        self._commit(df, _UPSERT, tag, delete_if)

    def unused_folders(self) -> list[str]:
        """List data folders the current snapshot doesn't use, for a retention policy to delete.

        Call only while no write is running: an in-progress write looks like an abandoned one. After
        deletion, old tags still count as applied, but their rows can no longer be read.
        """
        active_names = {commit.name for commit in self._layers()}
        all_names = list_names(self._spark, f"{self._folder}/data")
        return [self._data(name) for name in all_names if name not in active_names]

    def expired_markers(self, keep: int) -> list[str]:
        """List markers of superseded commits before the last ``keep``, for a retention policy.

        Delete them in the order returned. The data is unaffected and the table opens faster, but
        those commits' tags are lost, so ``keep`` must cover every write that may be retried.
        """
        if keep < 1:
            raise ValueError("At least the last write must be remembered")
        active_layers = self._layers()
        expired = [
            commit for commit in self._commits[:-keep] if commit not in active_layers
        ]
        return [self._marker(commit.name) for commit in expired]

    def _marker(self, name: str) -> str:
        return f"{self._folder}/commits/{name}"

    def _data(self, name: str) -> str:
        return f"{self._folder}/data/{name}"

    def _place(self, tag: str) -> int:
        indexed_commits = enumerate(self._commits)
        return max(
            i
            for i, commit in indexed_commits
            if (commit.kind, commit.tag) == (_UPSERT, tag)
        )

    def _layers(self, before: str | None = None) -> list[_Commit]:
        """Return the commits that make up the snapshot, oldest first.

        A compaction (``_COPY``) commit is tagged with the first version it replaces.
        """
        commits = (
            self._commits[: self._place(before)]
            if before in self.tags
            else self._commits
        )
        layers: list[_Commit] = []
        for commit in commits:
            if commit.kind != _UPSERT:
                layers = [
                    layer for layer in layers if layer.version < int(commit.tag or 0)
                ]
            layers.append(commit)
        return layers

    def _merge_newest_layers(self) -> None:
        layers = self._layers()
        sizes = [folder_bytes(self._spark, self._data(layer.name)) for layer in layers]
        start = len(layers) - 2
        while start and sum(sizes[start:]) >= MERGE_SHARE * sizes[start - 1]:
            start -= 1
        # Keep tombstones as long as an older layer may still contain the deleted rows.
        compacted_df = (
            self._newest(self._scan(layers[start:])) if start else self.read()
        )
        is_deleted = F.col("_deleted") if start else None
        self._commit(
            compacted_df.hint("rebalance"),
            _COPY,
            str(layers[start].version),
            is_deleted,
        )

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add("_version", "long")
            .add("_deleted", "boolean")
        )
        if not commits:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self._spark.range(0).select(*null_columns).filter(F.lit(False))
        folders = [self._data(commit.name) for commit in commits]
        return self._spark.read.schema(schema).parquet(*folders)

    def _newest(self, df: DataFrame) -> DataFrame:
        # Keep the keys outside the struct so that filters on them can be pushed down to the scan.
        value_columns = [name for name in df.columns if name not in self._keys]
        latest = F.max_by(F.struct(*value_columns), "_version").alias("newest")
        return df.groupBy(*self._keys).agg(latest).select(*self._keys, "newest.*")

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col("_deleted")).select(*self._schema.names)

    def _commit(
        self, df: DataFrame, kind: str, tag: str = "", delete_if: Column | None = None
    ) -> None:
        version = self.version + 1
        name = f"{version:010d}-{kind}-{uuid.uuid4().hex[:8]}-{quote(tag, safe='')}"
        columns = {
            field.name: F.col(field.name).cast(field.dataType) for field in self._schema
        }
        columns["_version"] = F.lit(version).cast("long")
        columns["_deleted"] = (
            F.lit(False) if delete_if is None else delete_if.eqNullSafe(True)
        )
        df.withColumns(columns).write.parquet(self._data(name))
        create_marker(self._spark, self._marker(name))
        self._commits.append(_Commit.parse(name))


def require_in_sync(tag: str, leader: KeyedTable, follower: KeyedTable) -> None:
    """Raise if an upsert other than ``tag`` was committed to ``leader`` but not to ``follower``."""
    pending_tags = set(leader.tags) - set(follower.tags) - {tag}
    if pending_tags:
        raise RuntimeError(
            f"Repeat the stopped run {sorted(pending_tags)} before applying {tag}"
        )
