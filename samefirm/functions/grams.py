"""Character n-grams and TF-IDF vectors for a batch of cleaned texts.

These functions run inside Spark tasks, on NumPy and Arrow arrays. A record has about 150 n-grams,
and counting them here is much cheaper than exploding them into Spark rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from samefirm.functions.ragged import Ragged, RowSums, batch_slices, spans, sum_runs

NO_NGRAM = -1

# Pads windows that extend past their token. Cleaned text never contains newlines or tabs.
_PAD_CHAR = "\n"

# Per-batch limits for paired_dot_products: densified vectors and products held in memory.
_DENSE_VECTORS = 64
_PRODUCTS_PER_BATCH = 1 << 16
# Bytes of paired text per batch. Vectorizing needs about 100 times this much memory.
_PAIRED_BYTES = 400_000


class Vocabulary(NamedTuple):
    """A fitted TF-IDF model: n-grams, their inverse document frequencies and the n-gram sizes."""

    grams: pa.Array
    idf: np.ndarray
    sizes: Sequence[int]


class TokenizedTexts(NamedTuple):
    """Mappings from texts to tokens, tokens to windows, and windows to n-grams.

    A window is the substring of a token that starts at a given position and has the maximum n-gram
    size. Its row in ``window_grams`` holds, for each size, the index into ``grams`` of the n-gram
    starting there, or ``NO_NGRAM`` if none fits or it is out of vocabulary. Tokens and windows
    repeat often, so both are deduplicated.
    """

    text_tokens: Ragged
    token_windows: Ragged
    window_grams: np.ndarray
    grams: pa.Array


class Vectors(NamedTuple):
    """L2-normalized sparse vectors, with their norms before normalization."""

    grams: Ragged
    weights: np.ndarray
    norms: np.ndarray

    def part(self, rows: slice) -> "Vectors":
        """Return a contiguous slice of the vectors."""
        weights = Ragged(self.grams.offsets, self.weights).part(rows).items
        return Vectors(self.grams.part(rows), weights, self.norms[rows])


class TextSums:
    """Sums the table rows of each text's n-grams into output row ``place[text]``.

    Texts share tokens and tokens share windows, so sums are aggregated level by level over the
    distinct values. This cuts the number of additions to a fifth.
    """

    def __init__(self, tokenized: TokenizedTexts):
        self.place = np.arange(len(tokenized.grams))
        self._levels = []
        for index in (*index_vocabulary_windows(tokenized), tokenized.text_tokens):
            self._levels.append(RowSums(index, self.place))
            self.place = self._levels[-1].place

    def __call__(self, table: np.ndarray) -> np.ndarray:
        for level in self._levels:
            table = level(table)
        return table


def index_vocabulary_windows(tokenized: TokenizedTexts) -> tuple[Ragged, Ragged]:
    """Return each window's in-vocabulary n-grams, and each token's windows that have any.

    A window's longest in-vocabulary n-gram determines the others, so its ID serves as the window
    ID. An extra window with no n-grams comes last.
    """
    longest_ids = np.full(len(tokenized.window_grams), NO_NGRAM)
    for gram_ids in tokenized.window_grams.T:
        longest_ids = np.where(gram_ids == NO_NGRAM, longest_ids, gram_ids)
    prefix_ids = np.full(
        (len(tokenized.grams) + 1, tokenized.window_grams.shape[1]), NO_NGRAM
    )
    prefix_ids[longest_ids] = tokenized.window_grams
    in_vocab = prefix_ids != NO_NGRAM
    tokens = Ragged(
        tokenized.token_windows.offsets, longest_ids[tokenized.token_windows.items]
    )
    return Ragged.from_lengths(
        in_vocab.sum(axis=1), prefix_ids[in_vocab]
    ), tokens.without(NO_NGRAM)


def tokenize_texts(
    texts: pa.Array, sizes: Sequence[int], grams: pa.Array | None = None
) -> TokenizedTexts:
    """Split cleaned texts into space-padded tokens, then into n-grams of the given ``sizes``.

    If ``grams`` is omitted, the vocabulary is every n-gram found in the texts.
    """
    sizes = sorted(set(sizes))
    parts = pc.split_pattern(texts, " ")
    is_token = pc.not_equal(parts.flatten(), "")
    tokens = parts.flatten().filter(is_token).dictionary_encode()
    text_ids = parts.value_parent_indices().filter(is_token).to_numpy()
    text_tokens = Ragged.from_rows(text_ids, tokens.indices.to_numpy(), len(texts))
    token_windows, windows = _extract_token_windows(
        tokens.dictionary, sizes[0], sizes[-1]
    )

    prefixes = pa.concat_arrays(
        [pc.utf8_slice_codeunits(windows, 0, size) for size in sizes]
    )
    prefixes = pc.if_else(pc.ends_with(prefixes, _PAD_CHAR), None, prefixes)
    if grams is None:
        grams = prefixes.drop_null().unique()
    gram_ids = pc.index_in(prefixes, grams).fill_null(NO_NGRAM).to_numpy()
    return TokenizedTexts(
        text_tokens, token_windows, gram_ids.reshape(len(sizes), -1).T.copy(), grams
    )


def _extract_token_windows(
    tokens: pa.Array, min_size: int, width: int
) -> tuple[Ragged, pa.Array]:
    """Return each token's window IDs, and the distinct windows as strings padded to ``width``."""
    padding = " " + _PAD_CHAR * width
    joined = "".join(
        [f" {token}{padding}" for token in tokens.to_numpy(zero_copy_only=False)]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(tokens).to_numpy().astype(np.intp) + 2
    n_windows = (lengths - min_size + 1).clip(0)
    starts = spans((lengths + width).cumsum() - (lengths + width), n_windows)

    # Deduplicate windows as raw bytes so that only the distinct ones need decoding.
    window_chars = np.column_stack(
        [code_points[starts + offset] for offset in range(width)]
    )
    raw = pa.Array.from_buffers(
        pa.binary(4 * width), len(starts), [None, pa.py_buffer(window_chars)]
    )
    window_ids = raw.dictionary_encode().indices.to_numpy()
    tab_delimited = np.full(
        (window_ids.max(initial=-1) + 1, width + 1), ord("\t"), "<u4"
    )
    tab_delimited[window_ids, :width] = window_chars
    windows = pc.split_pattern(
        [tab_delimited.tobytes().decode("utf-32-le")], "\t"
    ).flatten()[:-1]
    return Ragged.from_lengths(n_windows, window_ids), windows


def count_ngrams(tokenized: TokenizedTexts) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct n-gram IDs in ascending order, and their counts."""
    window_grams = tokenized.window_grams.take(tokenized.token_windows.items, axis=0)
    token_grams = Ragged(
        tokenized.token_windows.offsets * window_grams.shape[1], window_grams.ravel()
    )
    token_grams = token_grams.without(NO_NGRAM)
    positions, lengths = token_grams.locate(tokenized.text_tokens.items)

    # Build one (text, n-gram) key per occurrence, in the smallest dtype to speed up the sort.
    n_texts = tokenized.text_tokens.n_rows
    n_grams = max(len(tokenized.grams), 1)
    key_dtype = np.min_scalar_type((n_texts + 1) * n_grams)
    keys = np.repeat(
        (tokenized.text_tokens.row_of_item() * n_grams).astype(key_dtype), lengths
    )
    keys += token_grams.items.astype(key_dtype)[positions]
    keys, counts = np.unique(keys, return_counts=True)
    text_ids = keys // n_grams
    return (
        Ragged.from_rows(
            text_ids, (keys - text_ids * n_grams).astype(np.intp), n_texts
        ),
        counts,
    )


def compute_tfidf_vectors(tokenized: TokenizedTexts, idf: np.ndarray) -> Vectors:
    """Compute L2-normalized TF-IDF vectors; empty for texts with no in-vocabulary n-grams."""
    grams, counts = count_ngrams(tokenized)
    weights = counts * idf[grams.items]
    norms = np.sqrt(sum_runs(weights * weights, grams.lengths))
    weights /= np.repeat(norms, grams.lengths)
    return Vectors(grams, weights, norms)


def vectorize(texts: pa.Array, vocabulary: Vocabulary) -> Vectors:
    """Convert ``texts`` to TF-IDF vectors using a fitted vocabulary."""
    return compute_tfidf_vectors(
        tokenize_texts(texts, vocabulary.sizes, vocabulary.grams), vocabulary.idf
    )


def paired_dot_products(
    left: Vectors,
    left_rows: np.ndarray,
    right: Vectors,
    right_rows: np.ndarray,
    n_grams: int,
) -> np.ndarray:
    """Compute the dot product of ``left[left_rows[n]]`` and ``right[right_rows[n]]`` for all ``n``.

    Each pair's terms are always summed in the same order, so results are bitwise identical
    regardless of how the pairs are batched.
    """
    dot_products = np.zeros(len(left_rows))
    order = np.argsort(left_rows, kind="stable")
    cumulative_terms = right.grams.lengths[right_rows[order]].cumsum()
    batch_ids = (
        left_rows[order] // _DENSE_VECTORS + cumulative_terms // _PRODUCTS_PER_BATCH
    )
    dense = np.zeros(_DENSE_VECTORS * n_grams)
    for batch in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        rows, dense_rows = np.unique(left_rows[batch], return_inverse=True)
        positions, lengths = left.grams.locate(rows)
        scatter_idx = (
            np.repeat(np.arange(len(rows)) * n_grams, lengths)
            + left.grams.items[positions]
        )
        dense[scatter_idx] = left.weights[positions]
        positions, lengths = right.grams.locate(right_rows[batch])
        gather_idx = (
            np.repeat(dense_rows * n_grams, lengths) + right.grams.items[positions]
        )
        dot_products[batch] = sum_runs(
            dense[gather_idx] * right.weights[positions], lengths
        )
        dense[scatter_idx] = 0
    return dot_products


def paired_cosines(
    left: pa.Array, right: pa.Array, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute the row-wise cosine similarity of two text arrays in size-limited batches.

    Pairs with the same ``left`` text are batched together where possible.
    """
    pair_bytes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy() for texts in (left, right)
    )
    order = pc.sort_indices(left.dictionary_encode().indices).to_numpy()
    cosines = np.zeros(len(left))
    for batch in (
        order[rows] for rows in batch_slices(pair_bytes[order], _PAIRED_BYTES)
    ):
        cosines[batch] = _compute_batch_cosines(
            left.take(batch), right.take(batch), vocabulary
        )
    return cosines


def _compute_batch_cosines(
    left: pa.Array, right: pa.Array, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute cosine similarities for one batch, vectorizing each distinct text only once."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    vectors = vectorize(texts.dictionary, vocabulary)
    left_rows, right_rows = np.split(texts.indices.to_numpy(), 2)
    return paired_dot_products(
        vectors, left_rows, vectors, right_rows, len(vocabulary.idf)
    )
