"""Minimiser-based suffix sampling and matching within one bucket of a sparse suffix array."""

from typing import NamedTuple

import numpy as np

from samefirm.llm.words import is_run_start


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties."""
    packed = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed = np.minimum(packed[:-step], packed[step:])
        current_size += step
    return packed.astype(np.uint32).astype(np.int64)


class SortedSide(NamedTuple):
    """Suffixes sorted by anchor, then by the context words on one side of it.

    ``common`` is the longest common prefix (LCP) array: the number of context words each suffix
    shares with its predecessor in ``order``, or -1 if their anchors differ.
    """

    order: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, anchors: np.ndarray, words: np.ndarray) -> "SortedSide":
        """Sort by anchor and ``words``, which has one row per suffix, zero-padded past the end of the text."""
        sort_keys = np.hstack([anchors.view(np.uint32).reshape(-1, 2), words])
        order = np.argsort(
            np.ascontiguousarray(sort_keys).view(f"S{4 * sort_keys.shape[1]}").ravel()
        )
        words = words[order]
        matches_previous = np.zeros((len(words), words.shape[1] + 1), bool)
        matches_previous[1:, :-1] = (words[1:] == words[:-1]) & (words[1:] != 0)
        return cls(
            order,
            np.where(is_run_start(anchors[order]), -1, matches_previous.argmin(axis=1)),
        )

    def intervals(self, depth: int) -> np.ndarray:
        """Return an interval ID per suffix, shared by those with the same anchor and first ``depth`` words."""
        interval_ids = np.empty(len(self.order), np.int64)
        interval_ids[self.order] = np.cumsum(self.common < depth)
        return interval_ids


class MatchExtents(NamedTuple):
    """The number of matched words to the left and right of each suffix's anchor, or -1 if unmatched."""

    left: np.ndarray
    right: np.ndarray


def extend_matches(
    anchors: np.ndarray, contexts: np.ndarray, ranks: np.ndarray
) -> tuple[MatchExtents, MatchExtents]:
    """Return the match extents against any other suffix and against lower-ranked suffixes only.

    Each row of ``contexts`` holds ``margin`` words on either side of the anchor, and a match must
    extend the anchor by ``margin`` words in total. The best left match is not necessarily adjacent
    in suffix order, so every left/right split is tried: suffixes match if they share an LCP
    interval in both the left-context and right-context sort orders.
    """
    margin = contexts.shape[1] // 2
    left_side = SortedSide.of(anchors, contexts[:, :margin][:, ::-1])
    right_side = SortedSide.of(anchors, contexts[:, margin:])
    all_extents, earlier_extents = (
        MatchExtents(*np.full((2, len(ranks)), -1)) for _ in range(2)
    )
    for n_left in range(margin + 1):
        match_keys = left_side.intervals(n_left) << 32 | right_side.intervals(
            margin - n_left
        )
        order = np.argsort(match_keys)
        is_first = is_run_start(match_keys[order])
        group_starts = np.flatnonzero(is_first)
        group_ids = is_first.cumsum() - 1
        suffix_ranks = ranks[order]
        has_earlier = (
            suffix_ranks > np.minimum.reduceat(suffix_ranks, group_starts)[group_ids]
        )
        has_later = (
            suffix_ranks < np.maximum.reduceat(suffix_ranks, group_starts)[group_ids]
        )
        for extents, has_match in (
            (all_extents, has_earlier | has_later),
            (earlier_extents, has_earlier),
        ):
            suffixes = order[has_match]
            extents.left[suffixes] = n_left
            extents.right[suffixes] = np.maximum(
                extents.right[suffixes], margin - n_left
            )
    return all_extents, earlier_extents
