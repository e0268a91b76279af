"""Line-level exact and fuzzy deduplication across a corpus, keeping the first occurrence.

If a line is split into ``max_edits`` + 1 segments, at least one is unchanged after ``max_edits``
edits. Segments are indexed by line length and position, and each line probes the index with the few
substrings that could match a segment of a line of equal or shorter length (Pass-Join; Li, Deng,
Wang and Feng, 2011). Only hashes are shuffled until a line shares a bucket with another. Uses only
built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.edit_distance import (
    char_count,
    fixed_width_substring,
    to_fixed_width,
    within_edit_distance,
)
from tillwork.llm.frames import (
    WORD_PATTERN,
    document_key,
    prepare_shuffle_hash_side,
    filter_candidate_buckets,
    salt_count,
    store,
)
from tillwork.plans.skew import repartition_across_tasks

LANE_LINES = 256

_WHITE_SPACE = " \t\r\f\v"


def _trim_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _probe_positions(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the positions to probe as (length difference, segment, shift) tuples.

    At least one unchanged segment has no more edits than segments on either side of it, which
    bounds its shift from both ends of the line. The line's own segments are sorted first.
    """
    edit_range = range(max_edits + 1)
    positions = [
        (length_diff, segment, shift)
        for length_diff in edit_range
        for segment in edit_range
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]
    return sorted(positions, key=lambda position: (position[0], abs(position[2])))


def _segment_span(
    length: Column, segment: Column | int, max_edits: int
) -> tuple[Column, Column]:
    """Return the zero-based offset and size of a segment in a line of ``length`` characters."""
    start, end = (
        (length * bound / (max_edits + 1)).cast("int")
        for bound in (segment, segment + 1)
    )
    return start, end - start


def _bucket_keys(line: Column, length: Column, max_edits: int) -> Column:
    keys = []
    for length_diff, segment, shift in _probe_positions(max_edits):
        indexed_length = (length - length_diff).cast("long")
        start, count = _segment_span(indexed_length, segment, max_edits)
        substring = F.substring(line, start + shift + 1, count)
        keys.append(F.xxhash64(indexed_length, F.lit(segment), substring))
    return F.array(*keys)


def _distinct_lines(texts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first occurrence and its index and probe ``buckets``."""
    line, length = F.col("line"), F.col("length")
    return (
        texts.select(
            "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .select(
            F.struct("doc", "line_no").alias("place"),
            _trim_whitespace(line).alias("line"),
        )
        .withColumn("length", F.length(line))
        .select(
            "place",
            F.xxhash64(line).alias("hash"),
            F.crc32(line.cast("binary")).alias("checksum"),
            F.when(length >= min_chars, _bucket_keys(line, length, max_edits)).alias(
                "buckets"
            ),
        )
        .groupBy("hash", "checksum")
        .agg(F.min("place").alias("place"), F.first("buckets").alias("buckets"))
        .select(F.monotonically_increasing_id().alias("line_id"), "place", "buckets")
    )


def _split_again(members: DataFrame, max_edits: int) -> DataFrame:
    """Re-bucket each line on its ``rest``, the text left after removing the shared segment."""
    positions = F.expr(f"array({', '.join(map(str, _probe_positions(max_edits)))})")
    length_diff, segment, shift = (
        F.get(positions, "slot")[f"col{i}"] for i in (1, 2, 3)
    )
    rest = F.coalesce("rest", "chars")
    start, count = _segment_span(
        (char_count(rest) - length_diff).cast("long"), segment, max_edits
    )
    prefix_and_suffix = (
        fixed_width_substring(rest, 0, start + shift),
        fixed_width_substring(rest, start + shift + count, char_count(rest)),
    )
    slots = F.sequence(F.lit(0), F.array_size(positions) - 1)
    same_length_slots = F.filter(
        slots, lambda slot: F.get(positions, slot)["col1"] == length_diff
    )
    return (
        members.withColumn("rest", F.concat(*prefix_and_suffix))
        .withColumn("slot", F.explode(same_length_slots))
        .withColumn(
            "bucket",
            F.xxhash64(
                "bucket", segment, fixed_width_substring(rest, start + shift, count)
            ),
        )
        .withColumn("listed", F.col("listed") & (F.col("slot") <= max_edits))
        .drop("size")
    )


def _char_parity_mask(line: Column) -> Column:
    """Return a bitmask of character classes with odd counts. One edit flips at most two bits."""

    def toggle_bit(mask: Column, char: Column) -> Column:
        return mask.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(char))
        )

    return F.aggregate(F.split(line, ""), F.lit(0).cast("long"), toggle_bit)


def _with_line_chars(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Join lines back to their documents to add their characters and parity masks."""
    lines_by_doc = lines.groupBy(F.col("place.doc").alias("doc")).agg(
        F.collect_list(F.struct("line_id", "place")).alias("wanted")
    )
    matched_docs = texts.join(
        prepare_shuffle_hash_side(lines_by_doc, "wanted-lines"), "doc"
    )
    split_docs = matched_docs.withColumn("all", F.split("text", "\n"))
    lines_with_text = F.transform(
        "wanted",
        lambda ref: ref.withField(
            "line", _trim_whitespace(F.get("all", ref["place"]["line_no"]))
        ),
    )
    line = F.col("line")
    return split_docs.select(F.inline(lines_with_text)).select(
        "line_id",
        "place",
        to_fixed_width(line).alias("chars"),
        _char_parity_mask(line).alias("odd"),
    )


def _find_earlier_matches(
    later: DataFrame, earlier: DataFrame, join_keys: list[str], max_edits: int
):
    """Return the ids of ``later`` lines within ``max_edits`` of an earlier line.

    The semi join stops at the first match for each row.
    """
    length_diff = F.abs(char_count(F.col("new.chars")) - char_count(F.col("old.chars")))
    parity_distance = F.bit_count(F.col("new.odd").bitwiseXOR(F.col("old.odd")))
    conditions = [
        *(F.col(f"new.{key}") == F.col(f"old.{key}") for key in join_keys),
        parity_distance <= 2 * max_edits,
        F.col("new.listed") | F.col("old.listed"),
        F.col("old.place") < F.col("new.place"),
        parity_distance + length_diff <= 2 * max_edits,
        within_edit_distance(F.col("new.chars"), F.col("old.chars"), max_edits),
    ]
    return (
        later.alias("new")
        .join(earlier.alias("old"), conditions, "left_semi")
        .select("line_id")
    )


def _match_earliest_in_bucket(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the ids of lines within ``max_edits`` of the earliest line in any of their buckets."""
    earliest = F.min(F.struct("place", "chars", "odd")).alias("first")
    earliest_lines = members.groupBy("bucket").agg(earliest).select("bucket", "first.*")
    earliest_lines = store(
        earliest_lines.withColumn("listed", F.lit(True)), "line-leaders"
    )
    return _find_earlier_matches(members, earliest_lines, ["bucket"], max_edits)


def _match_any_in_bucket(
    unmatched: DataFrame, members: DataFrame, max_edits: int, lane_lines: int
):
    """Return the ids of ``unmatched`` lines within ``max_edits`` of any earlier bucket member."""
    num_salts = salt_count(lane_lines)
    salted = members.withColumn("lane", F.pmod(F.xxhash64("line_id"), num_salts))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = repartition_across_tasks(unmatched, "line_id").withColumn(
        "lane", all_salts
    )
    return _find_earlier_matches(replicated, salted, ["bucket", "lane"], max_edits)


def _find_oversized_buckets(
    unmatched: DataFrame, max_edits: int, lane_lines: int
) -> DataFrame:
    """Return the buckets that are cheaper to split than to compare pairwise.

    Splitting until the lines land in separate buckets costs up to O(length^2) per line.
    """
    length = F.min(char_count(F.coalesce("rest", "chars"))).cast("long")
    is_oversized = (F.count("*") > lane_lines * (length / 8) ** 2) & (
        length >= 3 * (max_edits + 1)
    )
    flagged = unmatched.groupBy("bucket").agg(is_oversized.alias("too_many"))
    return flagged.filter("too_many").select("bucket")


def _find_near_duplicates(
    lines: DataFrame, texts: DataFrame, max_edits: int, lane_lines: int
) -> DataFrame:
    """Return the ids of distinct lines that have an earlier line within ``max_edits``.

    Each line is first compared with the earliest line in its bucket, which resolves a large cluster
    of near-duplicates in one pass. Unmatched lines are then compared with the whole bucket, using a
    salted join to bound the group size. Buckets with too many unmatched lines (e.g. templated text)
    are split by segmenting the remainder of each line again.
    """
    probes = lines.select("line_id", F.posexplode("buckets").alias("slot", "bucket"))
    entries = filter_candidate_buckets(
        probes.withColumn("listed", F.col("slot") <= max_edits)
    )
    candidates = _with_line_chars(lines.join(entries, "line_id", "left_semi"), texts)
    full_lines = entries.join(candidates.distinct(), "line_id")
    full_lines = full_lines.withColumn("rest", F.lit(None).cast("binary"))
    members = store(full_lines, "line-members")
    duplicate_ids = lines.select("line_id").limit(0)
    while True:
        duplicate_ids = store(
            duplicate_ids.union(_match_earliest_in_bucket(members, max_edits)),
            "near-lines",
        )
        large_bucket_members = members.filter(F.col("size") > 2)
        unmatched = large_bucket_members.join(duplicate_ids, "line_id", "left_anti")
        oversized = store(
            _find_oversized_buckets(unmatched, max_edits, lane_lines),
            "overfull-buckets",
        )
        to_compare = unmatched.join(oversized, "bucket", "left_anti")
        matched_ids = _match_any_in_bucket(
            to_compare, large_bucket_members, max_edits, lane_lines
        )
        duplicate_ids = store(duplicate_ids.union(matched_ids), "near-lines")
        if oversized.isEmpty():
            return duplicate_ids
        rebucketed = _split_again(
            large_bucket_members.join(oversized, "bucket", "left_semi"), max_edits
        )
        members = filter_candidate_buckets(rebucketed)


def _with_deduplicated_text(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    id_col: str,
    text_col: str,
    lane_lines: int,
) -> DataFrame:
    """Return each ``row`` with its text deduplicated.

    ``filled`` and ``removed`` hold the line numbers of its non-blank and removed lines.
    """
    if min_chars <= 2 * max_edits:
        raise ValueError(
            "min_chars must be more than twice max_edits, or unrelated lines match"
        )
    doc_key = document_key(id_col, text_col).alias("doc")
    texts = docs.select(doc_key, F.col(text_col).cast("string").alias("text"))
    lines = store(_distinct_lines(texts, max_edits, min_chars), "lines")
    first_occurrences = (
        lines.join(
            _find_near_duplicates(lines, texts, max_edits, lane_lines),
            "line_id",
            "left_anti",
        )
        .groupBy(F.col("place.doc").alias("doc"))
        .agg(F.collect_list("place.line_no").alias("firsts"))
    )

    empty_array = F.array().cast("array<int>")
    line_nos = F.sequence(F.lit(0), F.array_size("lines") - 1)
    non_blank = F.filter(
        line_nos, lambda line_no: F.get("lines", line_no).rlike(WORD_PATTERN)
    )
    kept_lines = F.transform(
        F.array_except(line_nos, "removed"), lambda line_no: F.get("lines", line_no)
    )
    return (
        docs.select(doc_key, F.struct("*").alias("row"))
        .join(
            prepare_shuffle_hash_side(first_occurrences, "first-lines"), "doc", "left"
        )
        .withColumn("lines", F.split(F.col("row")[text_col].cast("string"), "\n"))
        .withColumn("filled", F.coalesce(non_blank, empty_array))
        .withColumn(
            "removed", F.array_except("filled", F.coalesce("firsts", empty_array))
        )
        .withColumn(
            "row", F.col("row").withField(text_col, F.array_join(kept_lines, "\n"))
        )
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lane_lines: int = LANE_LINES,
) -> DataFrame:
    """Return each row's id, deduplicated text, ``lines_kept`` and ``lines_removed``.

    ``removed_line_nos`` lists the zero-based numbers of the removed lines. Text is split on LF, and
    lines are compared with surrounding whitespace trimmed, ordered by id (nulls last) and line
    number. A line is removed if it equals any earlier line, kept or not, or if both have at least
    ``min_chars`` characters and an edit distance of at most ``max_edits``. Blank lines are kept and
    not counted, so null and empty texts are returned unchanged. Lines are compared in full,
    regardless of length.

    Rows with the same id and text are treated as one document and get the same result; rows that
    share only an id are ordered by a hash of their text. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    num_non_blank, num_removed = (
        F.array_size(name).cast("long") for name in ("filled", "removed")
    )
    texts = docs.select(id_col, text_col)
    return _with_deduplicated_text(
        texts, max_edits, min_chars, id_col, text_col, lane_lines
    ).select(
        "row.*",
        (num_non_blank - num_removed).alias("lines_kept"),
        num_removed.alias("lines_removed"),
        F.col("removed").alias("removed_line_nos"),
    )


def drop_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, leaving all other columns unchanged.

    Rows whose non-blank lines are all removed are dropped; rows that had none are kept.
    """
    deduplicated = _with_deduplicated_text(
        docs, max_edits, min_chars, id_col, text_col, LANE_LINES
    )
    num_non_blank = F.array_size("filled")
    num_removed = F.array_size("removed")
    # Avoid a plain filter: predicate pushdown would compute the line arrays a second time.
    return deduplicated.select(
        F.inline(
            F.when((num_removed == 0) | (num_removed < num_non_blank), F.array("row"))
        )
    )
