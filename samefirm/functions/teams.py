"""Anchor groups: a few consecutive anchors that share one column of the upper-bound table.

For each component of a text, a group's column holds the maximum value across its members. Its sum
over a text is therefore an upper bound on every member's sum, and is tighter for similar members.
Grouping only affects how many pairs are pruned early, never which neighbours are found.
"""

import numpy as np
import pyarrow as pa

from samefirm.functions.ceilings import TABLE_WIDTH
from samefirm.functions.grams import Vectors, Vocabulary, tokenize_texts
from samefirm.functions.ragged import sum_runs

# Maps each group size to the number of texts searched per requested neighbour after which score
# thresholds are high enough to make that size worthwhile.
_PAYS_FROM = {1: 0, 2: 3_000, 4: 8_000}
# Number of top-ranked words used as the sort key for grouping anchors.
_LEADING_WORDS = 4
# Lower thresholds are clipped to this value, or the other group members would be scaled toward 0.
_MIN_SCORE_THRESHOLD = 0.25


def choose_anchor_group_size(n_searched: int, k: int) -> int:
    """Return the group size to use once anchors have their top ``k`` of ``n_searched`` texts."""
    return max(
        size for size, min_texts in _PAYS_FROM.items() if n_searched >= min_texts * k
    )


def order_by_shared_words(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return sort indices that cluster texts sharing frequent, high-weight words."""
    tokenized = tokenize_texts(texts, vocabulary.sizes, vocabulary.grams)
    window_weights = np.append(vocabulary.idf**2, 0)[tokenized.window_grams].sum(axis=1)
    weights = sum_runs(
        window_weights[tokenized.token_windows.items], tokenized.token_windows.lengths
    )
    words = tokenized.text_tokens
    text_ids = tokenized.text_tokens.row_of_item()
    ranks = np.argsort(-np.bincount(words.items) * weights**2, kind="stable").argsort()
    sorted_ranks = np.sort(text_ids * len(ranks) + ranks[words.items]) - text_ids * len(
        ranks
    )
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    is_leading = positions < _LEADING_WORDS
    sort_keys = np.full((_LEADING_WORDS, len(texts)), len(ranks))
    sort_keys[positions[is_leading], text_ids[is_leading]] = sorted_ranks[is_leading]
    return np.lexsort(sort_keys[::-1])


def anchor_group_scales(
    anchors: Vectors, thresholds: np.ndarray, size: int, max_norm: float
) -> np.ndarray:
    """Return scale factors that equalize the score ``thresholds`` within each anchor group.

    There is one factor, at most 1, for each slot in the ``TABLE_WIDTH`` groups. The element-wise
    maximum of a group's scaled vectors has a norm of at most ``max_norm``.
    """
    if size == 1:
        return np.ones(TABLE_WIDTH)
    thresholds = (
        np.pad(thresholds, (0, TABLE_WIDTH * size - len(thresholds)), "edge")
        .clip(_MIN_SCORE_THRESHOLD)
        .reshape(-1, size)
    )
    scales = thresholds.min(axis=1, keepdims=True) / thresholds
    anchor_ids = anchors.grams.row_of_item()
    max_weights = np.zeros((TABLE_WIDTH, 1 + anchors.grams.items.max(initial=0)))
    flat_idx = anchor_ids // size * max_weights.shape[1] + anchors.grams.items
    np.maximum.at(
        max_weights.ravel(), flat_idx, anchors.weights * scales.take(anchor_ids)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", max_weights, max_weights))
    return (scales * max_norm / norms.clip(max_norm)[:, None]).ravel()


def max_per_anchor_group(table: np.ndarray) -> np.ndarray:
    """Reduce a table with one column per anchor to the maximum for each anchor group."""
    values = table.ravel()
    while len(values) > len(table) * TABLE_WIDTH:
        values = np.maximum(values[::2], values[1::2])
    return values.reshape(-1, TABLE_WIDTH)
