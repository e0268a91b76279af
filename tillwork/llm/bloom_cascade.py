"""Bloom filter cascade for exact set membership over a known key universe, in a few bits per member.

The first filter holds the members. The second holds the first filter's false positives, the third
holds the members that pass the second, and so on until no false positives remain. The level that
rejects a key determines its membership (as in CRLite; Larisch et al., 2017).
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches
from tillwork.llm.frames import store
from tillwork.plans.joins import BROADCAST_SETTING, broadcast_limit

_DIGEST_FIELDS = ("high", "low")
_MIN_HASHES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def digest(*cols: Column) -> Column:
    """Hash ``cols`` into the 128-bit key struct that ``BloomCascade`` expects."""
    return F.struct(
        *(F.xxhash64(F.lit(field), *cols).alias(field) for field in _DIGEST_FIELDS)
    )


def _unpack_digests(keys: pa.StructArray) -> np.ndarray:
    return np.stack(
        [keys.field(field).to_numpy().view(np.uint64) for field in _DIGEST_FIELDS]
    )


@dataclass(frozen=True)
class _BloomLevelSpec:
    depth: int
    words: int
    hashes: int

    def place(self, keys: np.ndarray, hash_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's word index and bit mask for one of this level's hash functions."""
        mixed = keys[0] + keys[1] * np.uint64(self.depth * 64 + hash_idx + 1)
        mixed = (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER
        return (mixed % self.words).astype(np.int64), np.uint64(1) << (mixed >> 58)


def _count_levels_passed(
    levels: list[tuple[_BloomLevelSpec, Broadcast]], keys: np.ndarray
) -> np.ndarray:
    levels_passed = np.zeros(keys.shape[1], np.int32)
    active_idx = np.arange(keys.shape[1])
    for shape, bitset in levels:
        for hash_idx in range(shape.hashes):
            word_idx, bit_mask = shape.place(keys[:, active_idx], hash_idx)
            active_idx = active_idx[bitset.value[word_idx] & bit_mask != 0]
        levels_passed[active_idx] += 1
    return levels_passed


def _emit_bit_masks(shape: _BloomLevelSpec, batches: Batches) -> Batches:
    for batch in batches:
        for hash_idx in range(shape.hashes):
            word_idx, bit_mask = shape.place(_unpack_digests(batch["key"]), hash_idx)
            yield pa.record_batch([word_idx, bit_mask.view(np.int64)], ["word", "bits"])


def _filter_by_level(
    level: tuple[_BloomLevelSpec, Broadcast], batches: Batches
) -> Batches:
    for batch in batches:
        yield batch.filter(
            _count_levels_passed([level], _unpack_digests(batch["key"])) == 1
        )


def _add_membership(
    levels: list[tuple[_BloomLevelSpec, Broadcast]], batches: Batches
) -> Batches:
    for batch in batches:
        offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(batch["keys"]))])
        is_member = (
            _count_levels_passed(levels, _unpack_digests(batch["keys"].flatten())) % 2
            == 1
        )
        membership = pa.ListArray.from_arrays(offsets, is_member)
        yield batch.drop_columns("keys").append_column("is_member", membership)


class BloomCascade:
    """Exact membership filter that distinguishes the members from all other keys in a universe.

    Both inputs need a ``digest`` column named ``key``. The cascade uses about
    1.44 x log2(universe / members) + 6 bits per member, so it grows logarithmically with the
    corpus. Raises ``ValueError`` if it would exceed the broadcast limit.
    """

    def __init__(self, members_df: DataFrame, universe_df: DataFrame):
        self._levels: list[tuple[_BloomLevelSpec, Broadcast]] = []
        include_df = store(members_df.select("key").distinct(), "members")
        exclude_df = universe_df.select("key")
        include_count = include_df.count()
        exclude_count = exclude_df.count()
        while include_count:
            self._add_level(include_df, include_count, exclude_count)
            positives_df = map_batches(
                exclude_df,
                partial(_filter_by_level, self._levels[-1]),
                exclude_df.schema,
            )
            if len(self._levels) == 1:
                positives_df = positives_df.distinct().subtract(include_df)
            include_df, exclude_df = store(positives_df, "false-positives"), include_df
            include_count, exclude_count = include_df.count(), include_count

    @property
    def level_bytes(self) -> list[int]:
        """The size of each level in bytes."""
        return [8 * shape.words for shape, _ in self._levels]

    def probe(self, df: DataFrame) -> DataFrame:
        """Replace the ``keys`` array with an ``is_member`` array. Keys must be in the universe."""
        template_df = df.drop("keys").withColumn(
            "is_member", F.lit(None).cast("array<boolean>")
        )
        return map_batches(
            df, partial(_add_membership, self._levels), template_df.schema
        )

    def _add_level(
        self, keys_df: DataFrame, include_count: int, exclude_count: int
    ) -> None:
        """Build and broadcast a filter sized for at most ``include_count`` expected false positives."""
        num_hashes = max(_MIN_HASHES, ceil(log2(max(exclude_count / include_count, 1))))
        shape = _BloomLevelSpec(
            len(self._levels),
            ceil(include_count * num_hashes / log(2) / 64),
            num_hashes,
        )
        if sum(self.level_bytes) + 8 * shape.words > broadcast_limit(
            keys_df.sparkSession
        ):
            raise ValueError(
                f"The list is too long for one cascade; raise {BROADCAST_SETTING}"
            )
        masks_df = map_batches(
            keys_df, partial(_emit_bit_masks, shape), "word long, bits long"
        )
        word_masks = (
            masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        bitset = np.zeros(shape.words, np.uint64)
        bitset[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )
        self._levels.append(
            (shape, keys_df.sparkSession.sparkContext.broadcast(bitset))
        )
