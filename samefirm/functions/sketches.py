"""Compact signatures for a batch of TF-IDF vectors: SimHash sketches and word chains."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from samefirm.functions.grams import (
    NO_NGRAM,
    TokenizedTexts,
    TextSums,
    Vocabulary,
    tokenize_texts,
)
from samefirm.functions.ragged import Ragged, sum_runs

SKETCH_BITS = 1024
# Number of words after the leading word of a chain, each stored as a 16-bit hash.
CHAINED_WORDS = 3

# Batch sizes that keep the working arrays in the CPU cache.
_BITS_PER_BATCH = 128
_COMPARISONS_PER_BATCH = 1 << 15


def simhash_sketches(
    texts: pa.Array, tokenized: TokenizedTexts, vocabulary: Vocabulary
) -> np.ndarray:
    """Return each text's SimHash: the signs of its random projections, packed into a row of bytes.

    The fraction of bits that differ between two sketches estimates the angle between their vectors
    divided by pi (Charikar, 2002).
    """
    weights = np.rint(2 * vocabulary.idf).astype(np.int16)
    signs = _random_codes(len(weights), SKETCH_BITS // 64).view(np.uint8)

    def compute_sketches(batch: TokenizedTexts, sum_dtype: type) -> np.ndarray:
        text_sums, chunks = TextSums(batch), []
        for planes in np.hsplit(signs, SKETCH_BITS // _BITS_PER_BATCH):
            table = (2 * np.unpackbits(planes, axis=1).astype(sum_dtype) - 1) * weights[
                :, None
            ]
            chunks.append(np.packbits(text_sums(table) > 0, axis=1))
        return np.hstack(chunks)[text_sums.place]

    sketches = compute_sketches(tokenized, np.int16)
    max_grams = (
        (pc.utf8_length(texts).to_numpy() + np.int64(2)) * 2 * len(vocabulary.sizes)
    )
    overflow_rows = np.flatnonzero(
        max_grams * weights.max(initial=0) > np.iinfo(np.int16).max
    )
    if overflow_rows.size:
        overflow_batch = tokenize_texts(
            texts.take(overflow_rows), vocabulary.sizes, vocabulary.grams
        )
        sketches[overflow_rows] = compute_sketches(overflow_batch, np.int32)
    return sketches


def word_chains(
    tokenized: TokenizedTexts, vocabulary: Vocabulary, coverage: float
) -> Ragged:
    """Return each text's chains as (leading word hash, packed hashes of the next-rarest words).

    A text's distinct words are sorted from rare to common, as estimated from their n-grams. Each
    word within the first ``coverage`` fraction of the text's weight starts a chain. Words are
    hashed by their in-vocabulary n-grams and skipped if they have none. The lowest 16 bits of the
    packed hashes are 0.
    """
    hashes, weights, rarity = _compute_word_stats(tokenized, vocabulary)
    by_rarity = np.lexsort((hashes, -rarity))
    n_words = max(len(hashes), 1)
    keys = (
        tokenized.text_tokens.row_of_item() * n_words
        + np.argsort(by_rarity)[tokenized.text_tokens.items]
    )
    keys = np.sort(keys[weights[tokenized.text_tokens.items] > 0])
    text_ids, ranks = np.divmod(keys[np.diff(keys, prepend=-1) > 0], n_words)
    hashes = hashes[by_rarity[ranks]]
    weights = weights[by_rarity[ranks]]

    next_hashes = np.zeros(len(text_ids), np.uint64)
    for offset in range(1, CHAINED_WORDS + 1):
        bits = hashes[offset:] >> np.uint64(48) << np.uint64(64 - 16 * offset)
        next_hashes[:-offset] |= bits * (text_ids[offset:] == text_ids[:-offset])
    preceding_weight = weights.cumsum() - weights
    preceding_weight -= preceding_weight[text_ids.searchsorted(text_ids)]
    is_leading = preceding_weight <= coverage * np.bincount(text_ids, weights)[text_ids]
    chains = np.column_stack([hashes, next_hashes])[is_leading].view(np.int64)
    return Ragged.from_rows(text_ids[is_leading], chains, tokenized.text_tokens.n_rows)


def window_hamming_distances(
    queries: np.ndarray, candidates: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute Hamming distances between each query sketch and its window of candidate sketches.

    Yields (query row indices, distances) in batches of equal window length.
    """
    queries, candidates = (
        sketches.view(np.uint64).T.copy() for sketches in (queries, candidates)
    )
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    widths, group_starts = np.unique(lengths[by_length], return_index=True)
    for width, group in zip(widths, np.split(by_length, group_starts[1:])):
        windows = sliding_window_view(candidates, width, axis=1)
        for rows in np.array_split(
            group, 1 + len(group) * width // _COMPARISONS_PER_BATCH
        ):
            distances = np.zeros((len(rows), width), np.uint16)
            window_starts = starts[rows]
            for query_bits, candidate_bits in zip(queries, windows):
                diff_bits = candidate_bits[window_starts]
                diff_bits ^= query_bits[rows, None]
                distances += np.bitwise_count(diff_bits)
            yield rows, distances


def _compute_word_stats(
    tokenized: TokenizedTexts, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Return each distinct word's hash, weight and rarity, independent of the rest of the batch.

    The weight is the word's contribution to a vector's squared norm. Rarity is ordered first by
    the number of out-of-vocabulary n-grams, then by the highest IDF of the remaining ones.
    """
    grams = tokenized.window_grams[tokenized.token_windows.items]
    word_ids = tokenized.token_windows.row_of_item()
    n_windows = tokenized.token_windows.lengths
    idf = np.append(vocabulary.idf, 0)[grams]
    gram_hashes = np.append(_random_codes(len(vocabulary.idf), 1), np.uint64(0))
    hashes = np.zeros(len(n_windows), np.uint64)
    max_idf = np.zeros(len(n_windows))
    np.add.at(hashes, word_ids, gram_hashes[grams].sum(axis=1))
    np.maximum.at(max_idf, word_ids, idf.max(axis=1))

    sizes = set(vocabulary.sizes)
    n_grams = sum((n_windows + min(sizes) - size).clip(0) for size in sizes)
    n_out_of_vocab = n_grams - sum_runs((grams != NO_NGRAM).sum(axis=1), n_windows)
    weights = sum_runs(np.ceil(idf**2).sum(axis=1), n_windows).astype(np.int64)
    return hashes, weights, n_out_of_vocab * vocabulary.idf.max(initial=0) + max_idf


def _random_codes(n_grams: int, codes_per_gram: int) -> np.ndarray:
    """Generate random 64-bit codes for each vocabulary n-gram, deterministic across tasks."""
    return np.random.PCG64(codes_per_gram).random_raw((n_grams, codes_per_gram))
