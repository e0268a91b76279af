"""Banded bit-parallel edit distance using only Spark SQL functions (Hyyrö, 2003).

Each column of the dynamic programming matrix is encoded as two bit masks: its positive (``rises``)
and negative (``falls``) vertical deltas. Only diagonals within the edit threshold are tracked, so
the band fits in one long regardless of line length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 30

_CHAR_BYTES = 4

# SQL loops can't exit early. Process columns in blocks so pairs over the threshold can skip them.
_BLOCK_COLUMNS = 32


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character) for constant-time indexing."""
    return F.encode(text, "UTF-32")


def char_count(chars: Column) -> Column:
    """Return the number of characters in text encoded by ``to_fixed_width``."""
    return F.shiftright(F.length(chars), 2)


def fixed_width_substring(
    chars: Column, offset: Column | int, length: Column | int
) -> Column:
    """Return ``length`` characters of ``to_fixed_width`` text from the zero-based ``offset``."""
    return F.substring(chars, offset * _CHAR_BYTES + 1, length * _CHAR_BYTES)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest integer up to ``limit`` that satisfies ``predicate``."""

    def try_set_bit(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when((candidate <= limit) & predicate(candidate), candidate).otherwise(
            acc
        )

    return F.aggregate(
        F.sequence(F.log2(limit + 1).cast("int"), F.lit(0)), F.lit(0), try_set_bit
    )


def _make_band(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    fields = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _advance_band(
    band: Column, match_mask: Column, target_bit: Column, max_edits: int
) -> Column:
    """Move the band one column right and one row down; ``target_bit`` is the last cell's diagonal."""
    band_mask = (1 << (2 * max_edits + 1)) - 1
    vertical_pos = band["rises"]
    vertical_neg = band["falls"]

    def advance(diagonal_zero: Column) -> Column:
        horizontal_pos = vertical_neg.bitwiseOR(
            diagonal_zero.bitwiseOR(vertical_pos).bitwiseXOR(band_mask)
        )
        shifted = F.shiftright(diagonal_zero, 1)
        return _make_band(
            diagonal_zero.bitwiseAND(vertical_pos).bitwiseOR(
                shifted.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
            ),
            shifted.bitwiseAND(horizontal_pos),
            band["distance"] + 1 - F.getbit(diagonal_zero, target_bit),
        )

    carry_mask = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
        vertical_pos
    )
    return _evaluate_once(
        carry_mask.bitwiseOR(match_mask).bitwiseOR(vertical_neg).bitwiseAND(band_mask),
        advance,
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two ``to_fixed_width`` texts are within Levenshtein distance ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}, not {max_edits}")
    left_len = char_count(left)
    right_len = char_count(right)
    min_len = F.least(left_len, right_len)
    len_diff = left_len - right_len

    def fold_within_threshold(
        positions: Column, band: Column, step_func: Callable
    ) -> Column:
        def guarded_step(band: Column, position: Column) -> Column:
            return F.when(band["distance"] > max_edits, band).otherwise(
                step_func(band, position)
            )

        return F.aggregate(positions, band, guarded_step)

    def process_column(band: Column, column: Column) -> Column:
        match_mask = sum(
            (
                fixed_width_substring(left, column + (bit - max_edits), 1)
                == fixed_width_substring(right, column, 1)
            ).cast("long")
            * (1 << bit)
            for bit in range(2 * max_edits + 1)
        )
        return _evaluate_once(
            match_mask,
            lambda x: _advance_band(band, x, len_diff + max_edits, max_edits),
        )

    def is_within_threshold(start: Column, end: Column) -> Column:
        def process_block(band: Column, first: Column) -> Column:
            last = F.least(first + _BLOCK_COLUMNS, end) - 1
            return fold_within_threshold(F.sequence(first, last), band, process_column)

        above_matrix_mask = (1 << max_edits) - 1
        in_matrix_mask = (1 << (2 * max_edits + 1)) - 1 - above_matrix_mask
        band = _make_band(
            F.lit(in_matrix_mask), F.lit(above_matrix_mask), F.abs(len_diff)
        )
        block_starts = F.sequence(start, end - 1, F.lit(_BLOCK_COLUMNS))
        return (start == end) | (
            fold_within_threshold(block_starts, band, process_block)["distance"]
            <= max_edits
        )

    # A common prefix or suffix never affects the distance, so only the middle is compared.
    def prefixes_match(length: Column) -> Column:
        return fixed_width_substring(left, 0, length) == fixed_width_substring(
            right, 0, length
        )

    def suffixes_match(length: Column) -> Column:
        return fixed_width_substring(
            left, left_len - length, length
        ) == fixed_width_substring(right, right_len - length, length)

    def compare_after_prefix(start: Column) -> Column:
        end = right_len - _binary_search_max(min_len - start, suffixes_match)
        return _evaluate_once(end, lambda x: is_within_threshold(start, x))

    return (F.abs(len_diff) <= max_edits) & _evaluate_once(
        _binary_search_max(min_len, prefixes_match), compare_after_prefix
    )
