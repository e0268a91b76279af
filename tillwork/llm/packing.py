"""Pack tokenised documents, in order, into fixed-length training sequences.

Dynamic programming finds the minimum-cost sequence boundaries: each padding token costs one, and
splitting a document incurs a penalty. The corpus is first partitioned at document boundaries into
runs of a few megabytes, and each run is packed independently and optimally.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, repeat
from math import inf, isfinite
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches, values
from tillwork.llm.frames import make_broadcast_table, store, text_or_empty
from tillwork.llm.prefix_sums import with_prefix_sums, with_slice
from tillwork.llm.tokenizing import TOKEN_DTYPE, SentenceTokenizer, shared_tokenizer
from tillwork.llm.words import chunk_by_bytes
from tillwork.plans.skew import task_count

RUN_BYTES = 2 * 1024 * 1024

# The first key of each run is collected and broadcast, so the run count is capped. Larger corpora
# get longer runs, which tasks process in chunks of bounded size.
MAX_RUNS = 250_000
_CHUNK_BYTES = 2 * RUN_BYTES
_ROW_BYTES = 16

_SEQUENCES_PER_RUN = 1 << 32
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and cut penalties measured in padding tokens."""

    window: int = 4096
    end_id: int = 2
    between_sentences: int = 32
    inside_sentence: int = 256

    def __post_init__(self):
        if self.window < 1 or not 0 <= self.between_sentences <= self.inside_sentence:
            raise ValueError(
                "The window must be positive, and a finer cut can't be cheaper"
            )


def find_min_cost_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the ascending ``positions``.

    A sequence from position i to j costs its padding, ``window - (j - i)``, plus j's penalty.
    Adding each position's token offset to its cost makes the transition cost independent of i, so
    the best i is the sliding-window minimum, found at the front of a monotonic queue.
    """
    queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:], strict=True):
        while queue[0][1] < position - window:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += window + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))
    cuts = [positions[-1]]
    while cuts[-1] != positions[0]:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
):
    """Return candidate cut positions and their penalties.

    Sentences longer than an eighth of the window can also be cut mid-sentence.
    """
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
    step = max(packing.window // 256, 1)
    mid_sentence_cuts = [
        np.arange(boundaries[i] + step, boundaries[i + 1], step)
        for i in np.flatnonzero(np.diff(boundaries) > packing.window // 8)
    ]
    positions = np.sort(np.concatenate([boundaries, *mid_sentence_cuts]))
    penalties = np.full(len(positions), packing.inside_sentence)
    penalties[np.searchsorted(positions, boundaries)] = packing.between_sentences
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _pack_chunk(
    chunk: list[tuple],
    tokenizer: SentenceTokenizer,
    packing: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    _, doc_ids, texts = zip(*chunk, strict=True)
    tokens, text_ends, sentence_ends = tokenizer.encode(texts)
    tokens = np.insert(tokens, text_ends, packing.end_id).astype(
        TOKEN_DTYPE, copy=False
    )
    doc_bounds = np.append(0, text_ends + np.arange(1, len(texts) + 1))
    sentence_ends = sentence_ends + np.searchsorted(
        text_ends, sentence_ends, side="right"
    )

    candidates = find_candidate_cuts(doc_bounds, sentence_ends, packing)
    cuts = np.array(find_min_cost_cuts(*candidates, packing.window))
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    buffers = [(piece_bounds * TOKEN_DTYPE.itemsize).astype(np.int32), tokens]
    token_ids = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {
            "id": pa.array(doc_ids, doc_ids[0].type).take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": starts - cuts[seq_idx],
            "ids": token_ids,
        }
    )


def _interleave_copies(chunk: list[tuple]) -> list[tuple]:
    """Order rows round-robin: all first copies, then all second copies, and so on.

    Copies of a row must be adjacent in the input.
    """
    indexed_rows = [pair for _, copies in groupby(chunk) for pair in enumerate(copies)]
    return [row for _, row in sorted(indexed_rows, key=itemgetter(0))]


def _expand_copies(batch: pa.RecordBatch) -> Iterator[tuple]:
    rows = zip(values(batch["run"]), batch["id"], values(batch["text"]), strict=True)
    for row, copies in zip(rows, values(batch["copies"]), strict=True):
        yield from repeat(row, copies)


def _pack_runs(
    definition: Broadcast, packing: PackingConfig, repeats_apart: bool, batches: Batches
) -> Batches:
    rows = (row for batch in batches for row in _expand_copies(batch))
    for run, docs in groupby(rows, itemgetter(0)):
        next_sequence_id = run * _SEQUENCES_PER_RUN
        tokenizer = shared_tokenizer(definition.value)
        for chunk in chunk_by_bytes(
            docs, _CHUNK_BYTES, lambda row: len(row[2]) + _ROW_BYTES
        ):
            ordered_chunk = _interleave_copies(chunk) if repeats_apart else chunk
            pieces = _pack_chunk(ordered_chunk, tokenizer, packing, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces


def _spread_hot_keys(hot_rows: DataFrame) -> DataFrame:
    """Salt the rows of each hot key across its ``runs``.

    Identical rows are aggregated into a count, which is split evenly among the runs.
    """
    copies = F.col("copies")
    num_runs = F.col("runs")
    salt = F.col("turn")
    return (
        hot_rows.groupBy(*hot_rows.drop("copies").columns)
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "turn", F.explode(F.sequence(F.lit(0), F.least(copies, num_runs) - 1))
        )
        .withColumn(
            "run",
            F.col("run")
            + (F.pmod(F.xxhash64("id", "text"), num_runs) + salt) % num_runs,
        )
        .withColumn(
            "copies", F.call_function("div", copies + num_runs - 1 - salt, num_runs)
        )
        .drop("turn")
    )


def assign_runs(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Add a ``run`` id that increases with ``key``, independent of the input partitioning.

    A hot key that fills several runs is the last key to start in the first of them, and its rows
    are distributed across all of them. ``copies`` is the number of identical input rows that each
    output row represents.
    """
    sizes = texts.groupBy("key").agg(
        F.sum(F.length("text") + 1).alias("size"), F.count("*").alias("rows")
    )
    prefix_sums, total_bytes = with_prefix_sums(
        store(sizes, "text-sizes").withColumn("tie", F.xxhash64("key"))
    )
    bytes_per_run = max(
        total_bytes / min(max(total_bytes // run_bytes, 1), MAX_RUNS), 1
    )
    run_bounds = prefix_sums.groupBy(F.floor(F.col("size_before") / bytes_per_run)).agg(
        F.min("key").cast("double"),
        F.max("key"),
        F.max_by(F.struct("size", "rows"), "size_before"),
    )
    runs_by_first_key = {
        first_key if run else -inf: (
            run,
            last_key,
            min(max(int(size / bytes_per_run), 1), num_rows),
        )
        for run, first_key, last_key, (size, num_rows) in sorted(run_bounds.collect())
        if not run or isfinite(first_key)
    }
    slices = make_broadcast_table(
        texts.sparkSession,
        f"slice long, run long, last_key {texts.schema['key'].dataType.simpleString()}, runs long",
        [
            (slice_id, *run_info)
            for slice_id, run_info in enumerate(runs_by_first_key.values())
        ],
    )
    # NaN keys sort past the last boundary, so clamp them to the last slice.
    clamped_slice = F.least("slice", F.lit(len(runs_by_first_key) - 1))
    sliced = with_slice(texts, list(runs_by_first_key)).withColumn(
        "slice", clamped_slice
    )
    num_runs = F.when(
        F.col("key").eqNullSafe(F.col("last_key")), F.col("runs")
    ).otherwise(1)
    assigned = sliced.join(slices, "slice").select(
        *texts.columns,
        "run",
        num_runs.alias("runs"),
        F.lit(1).cast("long").alias("copies"),
    )
    if any(count > 1 for *_, count in runs_by_first_key.values()):
        is_hot = F.col("runs") > 1
        assigned = assigned.filter(~is_hot).unionByName(
            _spread_hot_keys(assigned.filter(is_hot))
        )
    return assigned.drop("runs")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    order_by: str | None = None,
    run_bytes: int = RUN_BYTES,
    repeats_apart: bool = False,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece of a document in a sequence.

    Every token belongs to exactly one piece. Each piece has its document's id, ``start`` (token
    offset in the document), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (contiguous
    from 0) and ``ids`` as little-endian 32-bit integers. Sequence ids increase with the numeric
    ``order_by`` column (the id by default), with gaps between runs. ``tokenizer_file`` only needs
    to exist on the driver.

    A null or empty text yields only the end-of-document token; a long text spans sequences. Null
    keys sort first. Rows with the same key that fill several runs are distributed across them, even
    if the rows are identical. Within a run, ties are broken by id and a hash of the text. Duplicate
    rows are all packed, and are adjacent within a run. With ``repeats_apart``, the extra copies are
    instead moved to the end of their chunk of a few megabytes, so that a model can't predict a
    document from its copy in the same sequence. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    texts = docs.select(
        F.col(order_by or id_col).alias("key"),
        F.col(id_col).alias("id"),
        F.make_valid_utf8(text_or_empty(text_col)).cast("binary").alias("text"),
    )
    runs = assign_runs(texts, run_bytes)
    partitioned = runs.repartitionById(
        task_count(docs.sparkSession), F.col("run").cast("int")
    )
    ordered = partitioned.sortWithinPartitions("run", "key", "id", F.xxhash64("text"))
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    numeric_fields = ", ".join(f"{name} long" for name in _PIECE_COLUMNS)
    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, {numeric_fields}, ids binary"
    )
    pieces = map_batches(
        ordered, partial(_pack_runs, definition, packing, repeats_apart), schema
    )
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``window`` unless the token count is a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    num_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(num_tokens) == 1, 0)
        .otherwise(window - num_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            F.col("parts.offset").alias("offsets"),
            F.concat(token_ids, padding).alias("ids"),
        )
    )
