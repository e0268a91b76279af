"""Sample from possibly overlapping sources to meet per-source word count targets.

Word counts are aggregated by source pattern (a document's set of sources). A min-cost flow
allocates each pattern's words to sources, and seeded hashes select whole documents to fill those
allocations. Document text is never shuffled.
"""

from collections.abc import Iterator, Mapping
from itertools import groupby
from math import ceil, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwork.llm.batches import Batches, map_batches
from tillwork.llm.frames import WORD_PATTERN, make_broadcast_table, store, text_or_empty
from tillwork.llm.quota_flow import (
    SourcePattern,
    Source,
    compute_capped_targets,
    allocate_quotas,
)
from tillwork.plans.joins import broadcast_if_small

# Limits the size of the flow network (solved in one process) and the tables broadcast from it.
MAX_PATTERNS = 200_000

BLOCK_DOCS = 1024

_ALLOCATION_SCHEMA = "pattern long, lap int, start long, end long, source string"
_SELECTION_SCHEMA = "block long, draw long, source string"


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _fill_word_quota(doc_sizes: dict[int, int], quota: int) -> Iterator[int]:
    """Greedily pop documents that fit the word quota from ``doc_sizes`` and yield their hashes.

    The smallest remaining document is also selected if that brings the total closer to the quota.
    """
    for doc_hash, size in list(doc_sizes.items()):
        if size <= quota:
            quota -= doc_sizes.pop(doc_hash)
            yield doc_hash
    if (
        doc_sizes
        and doc_sizes[smallest := min(doc_sizes, key=doc_sizes.get)] < 2 * quota
    ):
        del doc_sizes[smallest]
        yield smallest


def _select_boundary_docs(batches: Batches) -> Batches:
    """Sample documents from partially allocated blocks, without replacement within each epoch."""
    schema = pa.schema(
        [("block", pa.int64()), ("draw", pa.int64()), ("source", pa.string())]
    )
    for batch in batches:
        for block, docs, allocations in zip(
            batch["block"], batch["docs"], batch["claims"], strict=True
        ):
            selections = []
            for _, epoch_allocations in groupby(
                allocations.as_py(), lambda allocation: allocation["lap"]
            ):
                doc_sizes = {doc["draw"]: doc["size"] for doc in docs.as_py()}
                selections += [
                    {
                        "block": block.as_py(),
                        "draw": doc_hash,
                        "source": allocation["source"],
                    }
                    for allocation in epoch_allocations
                    for doc_hash in _fill_word_quota(doc_sizes, allocation["words"])
                ]
            yield pa.RecordBatch.from_pylist(selections, schema)


class SourceMixer:
    """Compute a corpus's word counts once and sample source mixtures from it.

    ``source_col`` holds a single source or an array of sources. Null is treated as a regular
    source; an empty array means no source. A document's size is its word count, so null, empty and
    blank texts are never sampled. Rows with the same id, text and sources are sampled together, the
    same number of times; ids may be null. Sampling is deterministic for the same rows and seed.
    Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        seed: int = 0,
        max_repeats: int = 3,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
        block_docs: int = BLOCK_DOCS,
    ):
        self._docs = docs
        self._max_repeats = max_repeats
        self._id_col = id_col
        self._text = text_or_empty(text_col)
        sources = F.array(F.col(source_col).cast("string"))
        if isinstance(docs.schema[source_col].dataType, ArrayType):
            distinct_sources = F.array_sort(
                F.array_distinct(F.col(source_col).cast("array<string>"))
            )
            sources = F.coalesce(distinct_sources, F.array(F.lit(None)))
        doc_hash = F.xxhash64(F.lit(seed).cast("long"), id_col, self._text)
        self._identity = [sources.alias("sources"), doc_hash.alias("draw")]

        size = (
            F.regexp_count(self._text, F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        self._sized = store(
            docs.select(F.col(id_col).alias("id"), *self._identity, size), "sizes"
        )
        totals = self._sized.groupBy("sources").agg(F.sum("size"), F.count("*"))
        pattern_stats = totals.take(MAX_PATTERNS + 1)
        if len(pattern_stats) > MAX_PATTERNS:
            raise ValueError(
                f"Over {MAX_PATTERNS} sets of sources; group the sources more coarsely"
            )
        pattern_stats.sort(
            key=lambda row: [_source_sort_key(source) for source in row.sources]
        )
        self._sizes: dict[SourcePattern, int] = {
            tuple(names): num_words for names, num_words, _ in pattern_stats
        }
        # Block count and documents per block both grow at most as sqrt(documents in the pattern).
        self._patterns = self._small_table(
            "sources array<string>, pattern long, blocks long",
            [
                (names, pattern_id, min(ceil(num_docs / block_docs), isqrt(num_docs)))
                for pattern_id, (names, _, num_docs) in enumerate(pattern_stats)
            ],
        )

    @property
    def source_sizes(self) -> dict[Source, int]:
        """Word count per source, including shared documents, in code point order (null last)."""
        sizes: dict[Source, int] = {}
        for pattern, num_words in self._sizes.items():
            for source in pattern:
                sizes[source] = sizes.get(source, 0) + num_words
        return {source: sizes[source] for source in sorted(sizes, key=_source_sort_key)}

    def targets(
        self, weights: Mapping[Source, float], share: float = 1.0
    ) -> dict[Source, float]:
        """Return per-source word targets, splitting ``share`` of all words by ``weights``."""
        budget = share * sum(self._sizes.values())
        return compute_capped_targets(
            self.source_sizes, weights, budget, self._max_repeats
        )

    def ledger(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return each row's id, ``sources``, ``size`` and ``taken_for`` (one source per copy)."""
        assigned = self._with_taken_for(self._sized, targets, F.col("size") > 0)
        return assigned.select(
            F.col("id").alias(self._id_col), "sources", "size", "taken_for"
        )

    def documents(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return the mixture, with one row per sampled copy and all columns unchanged."""
        rows = self._docs.filter(self._text.rlike(WORD_PATTERN))
        rows = rows.select(*self._identity, F.struct("*").alias("row"))
        assigned = self._with_taken_for(rows, targets, F.lit(True))
        return assigned.select("row", F.explode("taken_for")).select("row.*")

    def _small_table(self, schema: str, rows: list[tuple]) -> DataFrame:
        return make_broadcast_table(self._docs.sparkSession, schema, rows)

    def _in_blocks(self, df: DataFrame) -> DataFrame:
        block = F.pmod("draw", "blocks") * MAX_PATTERNS + F.col("pattern")
        return df.join(self._patterns, "sources").withColumn("block", block)

    def _claims(self, targets: Mapping[Source, float]) -> DataFrame:
        """Allocate consecutive ranges of each pattern's words to its sources.

        A range that passes the end of the pattern wraps into the next epoch (``lap``).
        """
        quotas = {source: round(target) for source, target in targets.items()}
        flow = allocate_quotas(self._sizes, quotas, self._max_repeats)
        allocations = []
        for pattern_id, (pattern, size) in enumerate(self._sizes.items()):
            offset = 0
            for source, remaining in flow[pattern].items():
                while remaining:
                    epoch, start = divmod(offset, size)
                    length = min(remaining, size - start)
                    allocations.append(
                        (pattern_id, epoch, start, start + length, source)
                    )
                    offset = offset + length
                    remaining = remaining - length
        return self._small_table(_ALLOCATION_SCHEMA, allocations)

    def _with_taken_for(
        self, df: DataFrame, targets: Mapping, has_words: Column
    ) -> DataFrame:
        """Add ``taken_for``, the sources each row is sampled for.

        Blocks inside an allocated range are selected in full. Only boundary blocks are sampled at
        the document level.
        """
        doc_sizes = self._in_blocks(self._sized.filter(F.col("size") > 0))
        running_total = F.sum("size").over(
            Window.partitionBy("pattern").orderBy("block")
        )
        overlap = F.least("end", "reached") - F.greatest(
            "start", F.col("reached") - F.col("size")
        )
        block_allocations = store(
            doc_sizes.groupBy("pattern", "block")
            .agg(F.sum("size").alias("size"))
            .withColumn("reached", running_total)
            .join(self._claims(targets), "pattern")
            .withColumn("words", overlap)
            .filter(F.col("words") > 0),
            "claims",
        )
        is_full_block = F.col("words") == F.col("size")

        def collect_sorted(name: str, *columns: str) -> Column:
            return F.array_sort(F.collect_list(F.struct(*columns))).alias(name)

        boundary_blocks = block_allocations.filter(~is_full_block).groupBy("block")
        boundary_blocks = boundary_blocks.agg(
            collect_sorted("claims", "lap", "start", "words", "source")
        )
        boundary_docs = (
            doc_sizes.join(boundary_blocks, "block", "left_semi")
            .groupBy("block", "draw")
            .agg(F.sum("size").alias("size"))
            .groupBy("block")
            .agg(collect_sorted("docs", "draw", "size"))
        )
        selections = map_batches(
            boundary_docs.join(boundary_blocks, "block"),
            _select_boundary_docs,
            _SELECTION_SCHEMA,
        )
        selected_docs = selections.groupBy("block", "draw").agg(
            collect_sorted("picked", "source")
        )
        full_blocks = (
            block_allocations.filter(is_full_block)
            .groupBy("block")
            .agg(collect_sorted("whole", "source"))
        )
        assigned_sources = F.flatten(
            F.array_compact(F.array("whole.source", "picked.source"))
        )
        return (
            self._in_blocks(df)
            .join(
                broadcast_if_small(store(full_blocks, "whole-blocks")), "block", "left"
            )
            .join(
                broadcast_if_small(store(selected_docs, "picks")),
                ["block", "draw"],
                "left",
            )
            .withColumn(
                "taken_for", F.when(has_words, assigned_sources).otherwise(F.array())
            )
        )
