"""Similarity of two text columns, row by row. Every measure lies between 0 and 1."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    greatest,
    length,
    levenshtein,
    lit,
    size,
    try_divide,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from samefirm.functions.ragged import Ragged
from samefirm.functions.text import null_if_empty, empty_if_null, tokens

# Winkler's common-prefix bonus: the scaling factor per character, the maximum prefix length,
# and the Jaro similarity above which the bonus applies.
PREFIX_BONUS = 0.1
PREFIX_LENGTH = 4
PREFIX_BONUS_THRESHOLD = 0.7

# Pairs compared per batch, sized so that the working arrays fit in the CPU cache.
_PAIRS_PER_BATCH = 1024
# Up to this length, scanning the whole match window is faster than sorting the characters.
_MAX_SWEEP_LENGTH = 128
_POSITION_BITS = 40

_Matcher = Callable[[Ragged, Ragged, np.ndarray], tuple[np.ndarray, np.ndarray]]


def token_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of the two token sets, or 0 if both are empty."""
    a, b = tokens(left), tokens(right)
    jaccard = try_divide(size(array_intersect(a, b)), size(array_union(a, b)))
    return coalesce(jaccard, lit(0.0))


def exact_match(left: Column | str, right: Column | str) -> Column:
    """Return 1 if the values are equal, 0 if they differ, or null if either is null or empty."""
    return (null_if_empty(left) == null_if_empty(right)).cast("double")


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return 1 - (Levenshtein distance / longer length), or 0 if either text is empty."""
    a, b = null_if_empty(left), null_if_empty(right)
    return zeroifnull(1 - levenshtein(a, b) / greatest(length(a), length(b)))


def jaro_winkler(left: Column | str, right: Column | str) -> Column:
    """Return Jaro-Winkler similarity (Winkler, 1990) over all code points; 0 if either is empty."""
    return arrow_udf(jaro_winkler_batch, DoubleType())(
        empty_if_null(left), empty_if_null(right)
    )


def jaro_winkler_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute :func:`jaro_winkler` for two Arrow arrays with no nulls."""
    max_lengths = np.maximum(
        *(pc.utf8_length(texts).to_numpy() for texts in (left, right))
    )
    jaro = (max_lengths > 0).astype(float)
    unequal = np.flatnonzero(pc.not_equal(left, right).to_numpy(zero_copy_only=False))
    unequal = unequal[np.argsort(max_lengths[unequal])]
    short, long = np.split(
        unequal, [np.count_nonzero(max_lengths[unequal] <= _MAX_SWEEP_LENGTH)]
    )
    for pairs, matcher in ((short, _match_by_sweeping), (long, _match_by_sorting)):
        for start in range(0, len(pairs), _PAIRS_PER_BATCH):
            batch = pairs[start : start + _PAIRS_PER_BATCH]
            jaro[batch] = _jaro(
                _code_points(left.take(batch)), _code_points(right.take(batch)), matcher
            )
    # This overcounts the prefix of short identical texts, where the bonus is 0 anyway.
    prefix_len = np.zeros(len(left))
    for n in range(1, PREFIX_LENGTH + 1):
        prefixes = [pc.utf8_slice_codeunits(texts, 0, n) for texts in (left, right)]
        prefix_len += pc.equal(*prefixes).to_numpy(zero_copy_only=False)
    return pa.array(
        jaro
        + (jaro.round(9) > PREFIX_BONUS_THRESHOLD)
        * PREFIX_BONUS
        * prefix_len
        * (1 - jaro)
    )


def _code_points(texts: pa.Array) -> Ragged:
    joined = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return Ragged.from_lengths(
        pc.utf8_length(texts).to_numpy(), np.frombuffer(joined, "<u4")
    )


def _jaro(a: Ragged, b: Ragged, matcher: _Matcher) -> np.ndarray:
    """Compute the Jaro similarity of each pair of texts.

    ``matcher`` greedily pairs each character of ``a`` with the first equal, unmatched character of
    ``b`` in the match window, and returns a mask of the matched characters for each side.
    """
    a_matched, b_matched = matcher(
        a, b, np.maximum(np.maximum(a.lengths, b.lengths) // 2 - 1, 0)
    )
    a_idx = np.flatnonzero(a_matched)
    offsets = a_idx.searchsorted(a.offsets)
    matches = np.diff(offsets)
    transpositions = (
        np.diff(
            np.flatnonzero(a.items[a_idx] != b.items[b_matched]).searchsorted(offsets)
        )
        // 2
    )
    return (
        matches / np.maximum(a.lengths, 1)
        + matches / np.maximum(b.lengths, 1)
        + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3


def _match_by_sweeping(
    a: Ragged, b: Ragged, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match characters in short texts of similar length, using position-by-pair matrices.

    Whether positions i and j match depends only on position pairs with a smaller sum, so each
    anti-diagonal is resolved in one vectorized step across all texts.
    """
    width = int(max(a.lengths.max(), b.lengths.max()))
    max_reach = int(reach.max())
    char_dtype = np.min_scalar_type(max(a.items.max(initial=0), b.items.max(initial=0)))

    def to_dense(texts: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mask = (
            np.arange(width, dtype=np.int16) < texts.lengths.astype(np.int16)[:, None]
        )
        chars = np.zeros(mask.shape, char_dtype)
        chars[mask] = texts.items
        return chars.T.copy(), mask.T.copy(), mask

    (a_chars, a_unmatched, a_mask), (b_chars, b_unmatched, b_mask) = to_dense(
        a
    ), to_dense(b)
    in_window = np.abs(np.arange(-max_reach, max_reach + 1))[:, None] <= reach
    for diagonal in range(2 * width - 1):
        start = max(0, diagonal - width + 1, (diagonal - max_reach + 1) // 2)
        span = slice(start, diagonal - start + 1)
        a_available = a_unmatched[span]
        b_available = b_unmatched[span][::-1]
        is_match = a_chars[span] == b_chars[span][::-1]
        is_match &= in_window[max_reach + 2 * start - diagonal :: 2][: len(is_match)]
        is_match &= a_available
        is_match &= b_available
        a_available ^= is_match
        b_available ^= is_match
    return ~a_unmatched.T[a_mask], ~b_unmatched.T[b_mask]


def _match_by_sorting(
    a: Ragged, b: Ragged, reach: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Match characters in long texts in near-linear rather than quadratic time.

    With both sides sorted by character and position, a character's candidates form a contiguous
    range of ``b``, and conflicts only need to be resolved against its predecessor.
    """
    pair_ids = a.row_of_item()
    char_offset = np.arange(len(pair_ids)) - a.offsets[pair_ids]
    reach = reach[pair_ids]
    b_start = b.offsets[pair_ids]
    b_length = b.lengths[pair_ids]
    window_start = b_start + np.minimum(np.maximum(char_offset - reach, 0), b_length)
    window_end = b_start + np.minimum(char_offset + reach + 1, b_length)

    position_mask = (1 << _POSITION_BITS) - 1
    a_sorted = np.sort(
        a.items.astype(np.int64) << _POSITION_BITS | np.arange(len(a.items))
    )
    b_sorted = np.sort(
        b.items.astype(np.int64) << _POSITION_BITS | np.arange(len(b.items))
    )
    char_bits = a_sorted & ~position_mask
    position = a_sorted & position_mask
    candidate = b_sorted.searchsorted(char_bits | window_start[position])
    limit = b_sorted.searchsorted(char_bits | window_end[position])

    overlaps_previous = np.concatenate([[False], candidate[1:] < limit[:-1], [False]])
    idx = np.flatnonzero(overlaps_previous[1:] & ~overlaps_previous[:-1]) + 1
    while idx.size:
        candidate[idx] = np.maximum(
            candidate[idx], np.minimum(candidate[idx - 1] + 1, limit[idx - 1])
        )
        idx = idx[overlaps_previous[idx + 1]] + 1

    has_match = candidate < limit
    a_matched = np.zeros(len(a.items), bool)
    b_matched = np.zeros(len(b.items), bool)
    a_matched[position[has_match]] = True
    b_matched[b_sorted[candidate[has_match]] & position_mask] = True
    return a_matched, b_matched
