"""Exact top-k cosine search of pool texts for each anchor, within one neighbour search tile.

Every pair first gets a one-byte *upper bound* on its cosine. The few pairs with a high enough
bound get an *estimate* with a known error bound. The exact cosine is computed only for pairs that
could still be in an anchor's top k. The pool is searched block by block, and an anchor's k-th best
cosine so far is the *threshold* used to prune the next block.

Once the thresholds are high enough, a *group* of similar anchors can share one upper bound per
text, which divides the work per pair by the group size.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefirm.columns import RANK_DECIMALS
from samefirm.functions.batches import release_memory
from samefirm.functions.ceilings import TABLE_WIDTH, CosineUpperBounds, CompressedTexts
from samefirm.functions.grams import (
    TokenizedTexts,
    Vectors,
    Vocabulary,
    count_ngrams,
    tokenize_texts,
    index_vocabulary_windows,
    vectorize,
)
from samefirm.functions.ragged import (
    Ragged,
    RowSums,
    batch_slices,
    downcast_unsigned,
    positions_in_runs,
    sum_runs,
)
from samefirm.functions.teams import (
    order_by_shared_words,
    max_per_anchor_group,
    anchor_group_scales,
    choose_anchor_group_size,
)

# Maximum scale for quantizing anchor weights in estimates, so that a window's sum fits in 16 bits.
_SCALE = 256
# Number of top candidates to estimate per requested neighbour when probing for a threshold.
_PROBES_PER_NEIGHBOUR = 2
# Number of unpruned stripes per requested neighbour above which probing is worth the cost.
_CANDIDATES_PER_NEIGHBOUR = 50
# Fraction of unpruned stripes above which splitting the groups is cheaper than computing estimates.
_MOST_OPEN = 0.4

# Maximum size of a pool block, and the per-text overhead counted towards it.
_BLOCK_BYTES = 20_000_000
_BYTES_PER_TEXT = 32
# The first of several blocks is searched without anchor groups, so it is limited to this fraction.
_FIRST_BLOCK_FRACTION = 0.5

# Batch sizes that bound the working arrays: characters for n-gram counting, and terms for summing.
_CHARACTERS_AT_ONCE = 250_000
_TERMS_PER_BATCH = 12_000


class PoolVectors:
    """Text vectors stored as downcast n-gram counts, using a fifth of the memory of weights."""

    def __init__(self, tokenized: TokenizedTexts, idf: np.ndarray):
        parts = [
            (
                np.zeros(0, int),
                np.zeros(0, np.uint8),
                np.zeros(0, np.uint8),
                np.zeros(0),
            )
        ]
        for batch in _text_batch_slices(tokenized):
            offsets, tokens = tokenized.text_tokens.part(batch)
            unique_tokens, tokens = np.unique(tokens, return_inverse=True)
            subset = Ragged(offsets, tokens), tokenized.token_windows.take(
                unique_tokens
            )
            grams, counts = count_ngrams(
                TokenizedTexts(*subset, tokenized.window_grams, tokenized.grams)
            )
            weights = counts * idf[grams.items]
            norms = np.sqrt(sum_runs(weights * weights, grams.lengths))
            parts.append(
                (
                    grams.lengths,
                    downcast_unsigned(grams.items),
                    downcast_unsigned(counts),
                    norms,
                )
            )
        self._lengths, grams, self._counts, self.norms = map(
            np.concatenate, zip(*parts)
        )
        self._grams = Ragged.from_lengths(self._lengths, grams)
        self._idf = idf
        self._dense = np.zeros(TABLE_WIDTH * len(idf))

    def cosines(
        self, anchors: Vectors, anchor: np.ndarray, text: np.ndarray
    ) -> np.ndarray:
        """Compute the exact cosine of each pair, for up to ``TABLE_WIDTH`` anchors.

        Results are bitwise identical to :func:`paired_dot_products`.
        """
        dense_idx = anchors.grams.row_of_item() * len(self._idf) + anchors.grams.items
        self._dense[dense_idx] = anchors.weights
        cosines = np.zeros(len(text))
        for batch in batch_slices(self._lengths[text], _TERMS_PER_BATCH):
            positions, lengths = self._grams.locate(text[batch])
            grams = self._grams.items.take(positions).astype(np.intp)
            products = self._idf.take(grams)
            products *= self._counts.take(positions)
            products /= np.repeat(self.norms[text[batch]], lengths)
            grams += np.repeat(anchor[batch] * len(self._idf), lengths)
            products *= self._dense.take(grams)
            cosines[batch] = sum_runs(products, lengths)
        self._dense[dense_idx] = 0
        return cosines


class PoolTexts:
    """Search index over a tile's pool texts, reusable across batches of anchors."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary, group_size: int = 1):
        tokenized = tokenize_texts(texts, vocabulary.sizes, vocabulary.grams)
        release_memory()
        self._idf = vocabulary.idf
        self._per_team = group_size
        # Maximum norm of a group's vector, chosen to keep its members near their full scale.
        self._team_length = group_size ** (1 / 3)

        # Anchor vectors have unit norm, and rounding adds less than 1 per n-gram.
        windows, tokens = index_vocabulary_windows(tokenized)
        window_norms = np.sqrt(sum_runs(self._idf[windows.items] ** 2, windows.lengths))
        window_bounds = _SCALE * window_norms + windows.lengths
        n_windows = sum_runs(
            tokens.lengths[tokenized.text_tokens.items], tokenized.text_tokens.lengths
        )

        self._by_window = RowSums(windows, np.arange(len(self._idf)))
        positions = self._by_window.place
        tokens = Ragged(tokens.offsets, downcast_unsigned(positions)[tokens.items])
        self._pieces = CompressedTexts(
            tokenized.text_tokens, tokens, window_bounds[positions.argsort()]
        )
        self._n_pieces = downcast_unsigned(self._pieces.texts.lengths)

        # Memory usage peaks during compression, so build the vectors afterwards.
        self._vectors = PoolVectors(tokenized, self._idf)
        norms = self._vectors.norms
        self._to_cosine = 1 / norms.clip(1)
        self._largest = (
            _SCALE * self._team_length * norms + len(vocabulary.sizes) * n_windows
        )
        self._ceilings = CosineUpperBounds(
            self._pieces.texts, self._largest, self._to_cosine, positions[-1]
        )

    def nearest(
        self, anchors: Vectors, k: int, thresholds: np.ndarray | float = 0.0
    ) -> tuple[np.ndarray, ...]:
        """Find neighbours as in :func:`top_cosines`. Requires at least one anchor and ``k >= 1``.

        Texts with a cosine below an anchor's entry in ``thresholds`` may be omitted.
        """
        thresholds = np.broadcast_to(thresholds, anchors.grams.n_rows)
        k = min(k, len(self._to_cosine))
        anchor, text = self._contenders(anchors, k, thresholds, self._per_team)
        by_anchor = np.argsort(downcast_unsigned(anchor), kind="stable")
        anchor, text, cosine = anchor[by_anchor], text[by_anchor], np.zeros(len(text))
        for start in range(0, len(thresholds), TABLE_WIDTH):
            anchor_batch = anchors.part(slice(start, start + TABLE_WIDTH))
            pairs = slice(*anchor.searchsorted([start, start + TABLE_WIDTH]))
            cosine[pairs] = self._vectors.cosines(
                anchor_batch, anchor[pairs] - start, text[pairs]
            )
        return _select_top_k(anchor, text, cosine, k)

    def _contenders(
        self, anchors: Vectors, k: int, thresholds: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor and text indices of the candidate pairs for each anchor's top ``k``.

        Anchors are processed in groups of ``size``.
        """
        candidates = []
        for start in range(0, len(thresholds), TABLE_WIDTH * size):
            rows = slice(start, start + TABLE_WIDTH * size)
            anchor, text = self._one_pass(anchors.part(rows), k, thresholds[rows], size)
            candidates.append((start + anchor, text))
        return tuple(map(np.concatenate, zip(*candidates)))

    def _one_pass(
        self, anchors: Vectors, k: int, thresholds: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        """Find candidates for up to ``TABLE_WIDTH`` groups, splitting them if pruning is too weak.

        An estimate is the exact dot product with the quantized anchor vector, so its error is at
        most the norm of the quantization error. It is 0 if and only if the cosine is 0.
        """
        grams = anchors.grams
        gram_anchor = anchors.grams.row_of_item()
        width = TABLE_WIDTH * size
        scale = _SCALE * anchor_group_scales(
            anchors, thresholds, size, self._team_length
        )
        step = 1 / (scale[gram_anchor] * self._idf[grams.items])
        quantized = np.rint(anchors.weights / step).clip(1)
        squared_error = np.bincount(
            gram_anchor, (quantized * step - anchors.weights) ** 2, width
        )
        error = np.sqrt(squared_error) + 8 * np.finfo(np.float32).eps
        table = np.zeros((len(self._idf), width), np.uint16)
        table[grams.items, gram_anchor] = quantized
        piece_sums = self._pieces.add_up(self._by_window(table))
        self._ceilings.add_up(max_per_anchor_group(piece_sums))
        has_grams = np.pad(grams.lengths > 0, (0, width - len(thresholds)))

        def get_group_cutoffs(cutoff: np.ndarray) -> np.ndarray:
            return (
                np.where(has_grams, cutoff * scale, np.inf)
                .reshape(-1, size)
                .min(axis=1)
                .clip(0)
            )

        def filter_candidates(
            cutoff: np.ndarray, group: np.ndarray, text: np.ndarray
        ) -> tuple:
            """Return anchor, text and estimate for pairs meeting ``cutoff``, and the new cutoff."""
            by_length = np.argsort(self._n_pieces[text], kind="stable")
            group, text = group[by_length], text[by_length]
            scaled = self._estimate(piece_sums, group, text)
            scaled_cutoff = (
                (cutoff * scale).clip(np.finfo(float).tiny).reshape(-1, size)
            )
            hit_idx = np.flatnonzero(scaled >= scaled_cutoff.take(group, axis=0))
            anchor = group[hit_idx // size] * size + hit_idx % size
            estimates = scaled.take(hit_idx) / scale[anchor]
            cutoff = np.maximum(
                cutoff, _kth_largest(estimates, anchor, k, width) - 2 * error
            )
            return anchor, text[hit_idx // size], estimates, cutoff

        cutoff = np.pad(thresholds, (0, width - len(thresholds))) - error
        n_unpruned = np.count_nonzero(
            self._ceilings.open_stripes(get_group_cutoffs(cutoff))
        )
        if not thresholds.any() or n_unpruned > _CANDIDATES_PER_NEIGHBOUR * k * len(
            thresholds
        ):
            # Larger groups need more neighbours and have looser bounds, so they need more probes.
            probes = self._ceilings.promising(_PROBES_PER_NEIGHBOUR * k * size**2)
            *_, cutoff = filter_candidates(cutoff, *probes)
        if (
            size > 1
            and self._ceilings.open_stripes(get_group_cutoffs(cutoff)).mean()
            > _MOST_OPEN
        ):
            return self._contenders(anchors, k, thresholds, size // 2)
        anchor, text, estimates, cutoff = filter_candidates(
            cutoff, *self._ceilings.above(get_group_cutoffs(cutoff))
        )

        # Only the first k texts can be needed to pad a result with zero-cosine neighbours.
        anchors_to_pad = np.flatnonzero(cutoff[: grams.n_rows] <= 0)
        keep_mask = np.where(
            (cutoff > 0)[anchor], estimates >= cutoff[anchor], text >= k
        )
        return (
            np.append(anchor[keep_mask], np.repeat(anchors_to_pad, k)),
            np.append(text[keep_mask], np.tile(np.arange(k), len(anchors_to_pad))),
        )

    def _estimate(
        self, table: np.ndarray, group: np.ndarray, text: np.ndarray
    ) -> np.ndarray:
        """Compute a row of scaled estimates per (group, text) pair from a piece-by-anchor table.

        The texts must be sorted by piece count.
        """
        (offsets, pieces), member_sums = self._pieces.texts, table.reshape(
            len(table) * TABLE_WIDTH, -1
        )
        sums = np.zeros((len(text), member_sums.shape[1]))
        max_sums = self._largest[text]
        text_offsets = offsets[text]
        lengths = self._n_pieces[text].astype(int)
        batch_ids = lengths + lengths.cumsum() // _TERMS_PER_BATCH
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(batch_ids)]
        ):
            piece_ids = pieces.take(
                text_offsets[start:end] + np.arange(lengths[start])[:, None]
            )
            terms = member_sums.take(
                piece_ids * np.intp(TABLE_WIDTH) + group[start:end], axis=0
            )
            sum_dtype = np.min_scalar_type(int(max_sums[start:end].max()))
            sums[start:end] = np.add.reduce(terms, dtype=sum_dtype)
        sums *= self._to_cosine[text].repeat(member_sums.shape[1]).reshape(sums.shape)
        return sums


def _select_top_k(
    anchor: np.ndarray, text: np.ndarray, cosine: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top ``k`` pairs for each anchor, in rank order."""
    order = np.lexsort((text, -cosine.round(RANK_DECIMALS), anchor))
    top_k = order[positions_in_runs(anchor[order]) < k]
    return anchor[top_k], text[top_k], cosine[top_k]


def _kth_largest(values: np.ndarray, column: np.ndarray, k: int, n: int) -> np.ndarray:
    """Return the ``k``-th largest value in each of ``n`` columns, or 0 if it has fewer values."""
    order = np.argsort(-values)
    order = order[np.argsort(downcast_unsigned(column[order]), kind="stable")]
    kth = order[positions_in_runs(column[order]) == k - 1]
    return np.bincount(column[kth], values[kth], n)


def _iter_pool_blocks(
    chunks: Iterable[pa.Array], k: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield positions and texts per block: a small first block, then even splits of each chunk.

    Duplicate texts tie, so only the first ``k`` per chunk can be neighbours. The rest are dropped.
    """
    offset = 0
    for texts in filter(len, chunks):
        text_codes = texts.dictionary_encode().indices.to_numpy()
        by_text = np.argsort(text_codes, kind="stable")
        remaining = np.sort(by_text[positions_in_runs(text_codes[by_text]) < k])
        sizes = pc.binary_length(texts).to_numpy()[remaining] + _BYTES_PER_TEXT
        if offset == 0 and sizes.sum() >= _BLOCK_BYTES:
            n_first = 1 + sizes.cumsum().searchsorted(
                _FIRST_BLOCK_FRACTION * _BLOCK_BYTES
            )
            first = remaining[:n_first]
            remaining = remaining[n_first:]
            sizes = sizes[n_first:]
            yield first, texts.take(first)
        n_blocks = 1 + sizes.sum() // _BLOCK_BYTES
        for block in batch_slices(sizes, 1 + sizes.sum() // n_blocks):
            yield offset + remaining[block], texts.take(remaining[block])
        offset += len(texts)


def _text_batch_slices(tokenized: TokenizedTexts) -> list[slice]:
    lengths = sum_runs(
        tokenized.token_windows.lengths[tokenized.text_tokens.items],
        tokenized.text_tokens.lengths,
    )
    return batch_slices(lengths, _CHARACTERS_AT_ONCE)


def top_cosines(
    anchor_texts: pa.Array, pool_texts: pa.Array, vocabulary: Vocabulary, k: int
) -> tuple[np.ndarray, ...]:
    """Return anchor positions, pool positions and cosines for each anchor's ``k`` nearest texts.

    Ties are broken by earliest pool position. Short results are padded with zero-cosine texts.
    """
    return _select_top_k(
        *streaming_top_cosines(anchor_texts, [pool_texts], vocabulary, k), k
    )


def streaming_top_cosines(
    anchor_texts: pa.Array,
    pool_chunks: Iterable[pa.Array],
    vocabulary: Vocabulary,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Find neighbours as in :func:`top_cosines`, streaming ``pool_chunks`` without retaining them.

    The pairs are unordered. When texts tie for an anchor's last rank, the earliest from each chunk
    is included, so that the caller can break ties across chunks.
    """
    empty_result = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if len(anchor_texts) == 0 or k == 0:
        return empty_result
    order = order_by_shared_words(anchor_texts, vocabulary)
    anchor_texts = anchor_texts.take(order)
    batches = batch_slices(
        pc.binary_length(anchor_texts).to_numpy(), _CHARACTERS_AT_ONCE
    )
    results = [empty_result] * len(batches)
    thresholds = np.zeros(len(anchor_texts))
    n_searched = 0
    for block, texts in _iter_pool_blocks(pool_chunks, k):
        release_memory()
        pool = PoolTexts(texts, vocabulary, choose_anchor_group_size(n_searched, k))
        n_searched += len(block)
        release_memory()
        for n, batch in enumerate(batches):
            anchors = vectorize(anchor_texts[batch], vocabulary)
            anchor, record, cosine = pool.nearest(anchors, k, thresholds[batch])
            to_merge = zip(results[n], (batch.start + anchor, block[record], cosine))
            anchor, record, cosine = map(np.concatenate, to_merge)
            thresholds[batch] = _kth_largest(
                cosine, anchor - batch.start, k, batch.stop - batch.start
            )
            keep_mask = cosine.round(RANK_DECIMALS) >= thresholds[anchor].round(
                RANK_DECIMALS
            )
            results[n] = anchor[keep_mask], record[keep_mask], cosine[keep_mask]
        # Keep only one block's index in memory at a time.
        del pool
    anchor, record, cosine = map(np.concatenate, zip(*results))
    return order[anchor], record, cosine
