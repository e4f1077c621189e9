"""Quantized upper bounds on dot products between a few anchors and many texts, one byte per pair.

A text's score is the sum of its n-gram windows' rows in a lookup table with one column per anchor.
Windows that frequently co-occur are merged, as in byte-pair encoding, into a *piece* whose sum is
computed once for all texts. A text's upper bound is the sum of its pieces, each rounded up to a
multiple of the quantization step. It is never below the score, and is 0 only if the score is 0.
"""

import numpy as np
import pyarrow as pa

from samefirm.functions.ragged import (
    Ragged,
    RowSums,
    batch_slices,
    downcast_unsigned,
    spans,
)

# NumPy gathers rows fastest when they are 32 bytes long.
TABLE_WIDTH = 32

_ROWS_PER_BATCH = 8192
_UINT8_MAX = 255
# The quantization step is sized, up to its maximum, so this fraction of texts can be summed in uint8.
_SHORT_ROW_QUANTILE = 0.995
_MAX_QUANTIZATION_STEP = 256
# A piece's sum must fit in 16 bits, even after rounding up.
_MAX_PIECE_VALUE = 2**16 - 1 - _MAX_QUANTIZATION_STEP
# Number of pieces per chunk when summing a long text.
_CHUNK_SIZE = 16
# Number of texts per *stripe*, and of interleaved stripes per block of similar-length texts.
# A whole stripe is pruned if its maximum upper bound is too low.
_STRIPE_SIZE = 16
# The maxima of a few stripe groups give a cheap estimate of the top-n threshold.
_GROUPS_PER_PICK = 8
# Minimum number of occurrences for an adjacent pair of pieces to be merged.
_MIN_PAIR_COUNT = 20
_TOKEN_MERGE_PASSES = 7
_TEXT_MERGE_PASSES = 2
# Odd multipliers for hashing a pair of pieces.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)


class CompressedTexts:
    """Texts encoded as short lists of pieces, each a window or a merge of two earlier pieces.

    ``window_bounds`` holds an upper bound on the values in each window's table row.
    """

    def __init__(
        self, text_tokens: Ragged, token_windows: Ragged, window_bounds: np.ndarray
    ):
        self._largest, self._joins = window_bounds, []
        token_counts = np.bincount(text_tokens.items, minlength=token_windows.n_rows)
        texts = text_tokens.spelled_out(
            self._joined(token_windows, token_counts, _TOKEN_MERGE_PASSES)
        )
        # Merge adjacent words first, then frequent words regardless of position.
        text_weights = np.ones(texts.n_rows)
        texts = self._joined(texts, text_weights, 1)
        texts = self._joined(
            _sort_items_by_frequency(texts), text_weights, _TEXT_MERGE_PASSES
        )
        self.texts = Ragged(texts.offsets, downcast_unsigned(texts.items))
        self._sums = np.empty((len(self._largest), TABLE_WIDTH), np.uint16)

    def add_up(self, window_sums: np.ndarray) -> np.ndarray:
        """Compute all piece sums from the window sums. The next call overwrites the result."""
        if self._sums.shape[1] != window_sums.shape[1]:
            self._sums = np.empty((len(self._sums), window_sums.shape[1]), np.uint16)
        sums = self._sums
        sums[: len(window_sums)] = window_sums
        for start, pairs in self._joins:
            np.add(*sums.take(pairs, axis=0), out=sums[start : start + pairs.shape[1]])
        return sums

    def _joined(self, rows: Ragged, row_weights: np.ndarray, n_passes: int) -> Ragged:
        """Compress rows. Each pass merges frequent pairs that outnumber their neighbouring pairs."""
        for _ in range(n_passes):
            items = rows.items.astype(np.int32)
            n_pieces = len(self._largest)
            positions, weights = _find_frequent_pair_candidates(
                Ragged(rows.offsets, items), row_weights
            )
            encoded = pa.array(
                items[positions] * np.int64(n_pieces) + items[positions + 1]
            ).dictionary_encode()
            pair_ids = encoded.indices.to_numpy().astype(np.intp)
            pairs = np.stack(np.divmod(encoded.dictionary.to_numpy(), n_pieces))
            fits_uint16 = self._largest[pairs].sum(axis=0) <= _MAX_PIECE_VALUE
            # Break ties randomly, or a run of equally frequent pairs would get one merge per pass.
            jitter = np.random.default_rng(0).random(len(fits_uint16))
            priority = np.zeros(len(items) + 1, np.float32)
            priority[positions + 1] = (
                (np.bincount(pair_ids, weights) + jitter) * fits_uint16
            ).astype(np.float32)[pair_ids]
            local_maxima = np.flatnonzero(
                ((priority[1:-1] > priority[:-2]) & (priority[1:-1] >= priority[2:]))[
                    positions
                ]
            )

            positions = positions[local_maxima]
            pair_ids = pair_ids[local_maxima]
            is_frequent = (
                np.bincount(pair_ids, weights[local_maxima], len(fits_uint16))
                >= _MIN_PAIR_COUNT
            )
            to_merge = np.flatnonzero(is_frequent[pair_ids])
            items[positions[to_merge]] = (
                n_pieces + is_frequent.cumsum()[pair_ids[to_merge]] - 1
            )
            items[positions[to_merge] + 1] = -1
            rows = Ragged(rows.offsets, items).without(-1)
            pairs = pairs[:, is_frequent]
            self._largest = np.append(self._largest, self._largest[pairs].sum(axis=0))
            for start in range(0, pairs.shape[1], batch_size := _ROWS_PER_BATCH // 4):
                self._joins.append(
                    (n_pieces + start, pairs[:, start : start + batch_size].copy())
                )
        return rows


class CosineUpperBounds:
    """Upper bounds for a fixed set of texts, recomputed per lookup table and scaled by ``scales``.

    ``texts`` lists the pieces of each text, and ``max_sums`` holds an upper bound on each text's
    sum. The row of the padding piece ``pad_id`` must be 0 in every table.
    """

    def __init__(
        self, texts: Ragged, max_sums: np.ndarray, scales: np.ndarray, pad_id: int
    ):
        # Rounding up adds less than one quantization step per piece.
        target_step = np.quantile(
            max_sums / (_UINT8_MAX - texts.lengths).clip(1), _SHORT_ROW_QUANTILE
        )
        self._unit = min(1 + int(target_step), _MAX_QUANTIZATION_STEP)
        max_quantized_sums = max_sums / self._unit + texts.lengths
        is_long = max_quantized_sums > _UINT8_MAX

        # Store the most frequent pieces contiguously for CPU cache locality.
        short_pieces = texts.take(np.flatnonzero(~is_long)).items
        piece_counts = np.bincount(short_pieces)
        frequency_order = np.argsort(-piece_counts, kind="stable")
        self._used = frequency_order[: np.count_nonzero(piece_counts)]
        self._units = np.empty((len(self._used), TABLE_WIDTH), np.uint8)
        short_pieces = Ragged.from_lengths(texts.lengths * ~is_long, short_pieces)
        self._short = RowSums(
            short_pieces, frequency_order.argsort(), scales, _ROWS_PER_BATCH
        )
        self._room = np.empty((_ROWS_PER_BATCH, TABLE_WIDTH), np.uint8)

        # Long texts are summed in a wider dtype, then quantized with a per-text step.
        long_ids = np.flatnonzero(is_long)
        steps = np.where(is_long, 1 + max_sums // _UINT8_MAX, self._unit).astype(
            np.int64
        )
        self._long = [
            (
                *_to_padded_chunks(texts.take(text_ids), pad_id),
                self._short.place[text_ids],
                steps[text_ids, None],
            )
            for text_ids in (
                long_ids[batch]
                for batch in batch_slices(
                    texts.lengths[long_ids] + _CHUNK_SIZE, _ROWS_PER_BATCH
                )
            )
        ]

        # Pad the last block with rows whose upper bounds stay 0.
        text_order = np.pad(
            self._short.place.argsort(), (0, -len(scales) % _STRIPE_SIZE**2), "edge"
        )
        self._bytes = np.zeros((len(text_order), TABLE_WIDTH), np.uint8)
        self._striped = (
            text_order.reshape(-1, _STRIPE_SIZE, _STRIPE_SIZE)
            .swapaxes(1, 2)
            .reshape(-1, _STRIPE_SIZE)
        )
        self._worth = (steps * scales).astype(np.float32)[self._striped]
        self._least_worth = self._worth.reshape(-1, _STRIPE_SIZE**2).min(
            axis=1, keepdims=True
        )
        self._most_worth = self._worth.reshape(-1, _STRIPE_SIZE**2).max(
            axis=1, keepdims=True
        )

    def add_up(self, piece_sums: np.ndarray) -> None:
        """Recompute the upper bounds from a table of piece sums with ``TABLE_WIDTH`` columns."""
        for start in range(0, len(self._used), batch_size := _ROWS_PER_BATCH // 2):
            sums = piece_sums.take(self._used[start : start + batch_size], axis=0)
            sums += self._unit - 1
            sums //= self._unit
            self._units[start : start + batch_size] = sums
        self._short.into(self._bytes, self._units, self._room)
        for chunks, chunk_offsets, rows, steps in self._long:
            sums = np.add.reduce(piece_sums.take(chunks, axis=0), dtype=np.uint32)
            self._bytes[rows] = -(
                -np.add.reduceat(sums, chunk_offsets, dtype=np.int64) // steps
            )
        self._tops = self._bytes.reshape(
            -1, _STRIPE_SIZE, _STRIPE_SIZE * TABLE_WIDTH
        ).max(axis=1)

    def promising(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (column, text) indices of about ``n`` high, nonzero bounds per column."""
        stripe_scores = (self._tops * self._least_worth).reshape(-1, TABLE_WIDTH)
        n_groups = min(len(stripe_scores), _GROUPS_PER_PICK * n)
        groups = stripe_scores[
            : len(stripe_scores) - len(stripe_scores) % n_groups
        ].reshape(-1, n_groups, TABLE_WIDTH)
        thresholds = np.sort(groups.max(axis=0), axis=0)[-min(n, n_groups)].clip(
            np.finfo(np.float32).tiny
        )
        is_candidate = stripe_scores.reshape(self._tops.shape) >= np.tile(
            thresholds, _STRIPE_SIZE
        )
        stripe, column = np.divmod(np.flatnonzero(is_candidate), TABLE_WIDTH)
        return (
            column,
            self._striped[stripe, self._in_stripes(stripe, column).argmax(axis=1)],
        )

    def above(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (column, text) indices of bounds above their column's non-negative threshold."""
        stripe, column = np.divmod(
            np.flatnonzero(self.open_stripes(thresholds)), TABLE_WIDTH
        )
        is_candidate = self._in_stripes(stripe, column) > thresholds[column, None]
        indices, offsets = np.divmod(np.flatnonzero(is_candidate), _STRIPE_SIZE)
        return column[indices], self._striped[stripe[indices], offsets]

    def open_stripes(self, thresholds: np.ndarray) -> np.ndarray:
        """Return, per stripe and column, whether any bound may exceed the column's threshold."""
        quantized_thresholds = (
            (thresholds / self._most_worth).clip(0, _UINT8_MAX).astype(np.uint8)
        )
        return self._tops > np.tile(quantized_thresholds, _STRIPE_SIZE)

    def _in_stripes(self, stripe: np.ndarray, column: np.ndarray) -> np.ndarray:
        blocks = self._bytes.reshape(-1, _STRIPE_SIZE, _STRIPE_SIZE, TABLE_WIDTH)
        return (
            blocks[stripe // _STRIPE_SIZE, :, stripe % _STRIPE_SIZE, column]
            * self._worth[stripe]
        )


def _find_frequent_pair_candidates(
    rows: Ragged, row_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and row weights of adjacent pairs that may be frequent.

    Most pairs are rare, and counting by hash bucket prunes them using little time and memory.
    """
    weights = np.repeat(row_weights.astype(float), rows.lengths)
    weights[rows.offsets[1:][rows.lengths > 0] - 1] = 0
    items = rows.items.view(np.uint32)
    weights = weights[:-1]
    hashes = items[:-1] * _HASH_MULTIPLIERS[0] + items[1:] * _HASH_MULTIPLIERS[1]
    buckets = (hashes >> 32 - (1 + len(items) // 8).bit_length()).astype(np.intp)
    positions = np.flatnonzero(
        (np.bincount(buckets, weights) >= _MIN_PAIR_COUNT)[buckets] & (weights > 0)
    )
    return positions, weights[positions]


def _to_padded_chunks(rows: Ragged, pad_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return chunks padded with ``pad_id``, one per column, and each row's first chunk index."""
    n_chunks = 1 + rows.lengths // _CHUNK_SIZE
    chunk_offsets = n_chunks.cumsum() - n_chunks
    chunks = np.full((n_chunks.sum(), _CHUNK_SIZE), pad_id)
    chunks.put(spans(_CHUNK_SIZE * chunk_offsets, rows.lengths), rows.items)
    return chunks.T.copy(), chunk_offsets


def _sort_items_by_frequency(rows: Ragged) -> Ragged:
    """Sort the items in each row by descending frequency across all rows."""
    frequency_order = np.argsort(-np.bincount(rows.items), kind="stable")
    row_offsets = rows.row_of_item() * len(frequency_order)
    ranks = np.sort(row_offsets + frequency_order.argsort()[rows.items]) - row_offsets
    return Ragged(rows.offsets, frequency_order[ranks])
