"""Vectorized byte-pair encoding (BPE) using speculative matching and verification.

A token sequence is the BPE encoding of a word if and only if every token and every adjacent pair
encodes to itself (Berglund and van der Merwe, 2023, "Formalizing BPE Tokenization"). Each word is
therefore tokenized by greedy longest match and its adjacent pairs are verified. Only words that
fail fall back to merging in rank order. Words are rows of base symbol ids in a :class:`Ragged`.
"""

import heapq

import numpy as np
import pandas as pd

from samefirm.functions.ragged import Ragged, spans
from samefirm.llm.words import is_run_start

_NO_MERGE = np.iinfo(np.int32).max
# Words are matched in segments of this many symbols to bound the number of iterations.
_SEGMENT_LENGTH = 64
# Longer words use a heap-based merge, since the vectorized merge needs one pass per rank.
_LONG_WORD_LENGTH = 256


class MergeTable:
    """BPE merge rules in rank order, as rows of (left token, right token, merged token)."""

    def __init__(self, merges: np.ndarray, n_tokens: int):
        self._n_tokens = n_tokens
        self._left, self._right, self._made = merges.reshape(-1, 3).T.astype(np.int64)
        ranks = np.arange(len(self._made))
        self._made_at = np.full(n_tokens, -1)
        self._made_at[self._made] = ranks
        input_ranks = np.maximum(self._made_at[self._left], self._made_at[self._right])
        if (self._made_at[self._made] != ranks).any() or (input_ranks >= ranks).any():
            raise ValueError(
                "each token must be made by one merge, after those of its parts"
            )
        self._pairs = pd.Index(self._left * n_tokens + self._right)
        self._edges, self._token_at = self._build_trie()

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids of each word."""
        candidates = self.speculate(words)
        word_ids = candidates.row_of_item()
        failed = self.failing(candidates)
        indices, lengths = words.locate(np.flatnonzero(failed))
        merged = self.merge(Ragged.from_lengths(lengths, words.items[indices]))

        lengths = candidates.lengths
        lengths[failed] = merged.lengths
        was_merged = np.repeat(failed, lengths)
        tokens = np.empty(len(was_merged), np.int64)
        tokens[was_merged], tokens[~was_merged] = (
            merged.items,
            candidates.items[~failed[word_ids]],
        )
        return Ragged.from_lengths(lengths, tokens)

    def speculate(self, words: Ragged) -> Ragged:
        """Tokenize each word by greedy longest match, from left to right."""
        n_segments = -(-words.lengths // _SEGMENT_LENGTH)
        starts = np.repeat(words.offsets[:-1], n_segments)
        starts += _SEGMENT_LENGTH * spans(np.zeros_like(n_segments), n_segments)
        ends = np.minimum(
            starts + _SEGMENT_LENGTH, np.repeat(words.offsets[1:], n_segments)
        )
        token_by_start = np.full(len(words.items), -1)
        while len(starts):
            token_by_start[starts], starts = self._longest_matches(
                words.items, starts, ends
            )
            starts, ends = starts[starts < ends], ends[starts < ends]
        token_starts = np.flatnonzero(token_by_start >= 0)
        return Ragged(
            token_starts.searchsorted(words.offsets), token_by_start[token_starts]
        )

    def failing(self, candidates: Ragged) -> np.ndarray:
        """Return a mask of the words with an adjacent token pair that BPE would not produce."""
        word_ids = candidates.row_of_item()
        pairs = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        left = candidates.items[pairs]
        right = candidates.items[pairs + 1]
        invalid_pairs = pairs[
            ~self._compatible(left, right, np.full(len(pairs), _NO_MERGE))
        ]
        return np.bincount(word_ids[invalid_pairs], minlength=candidates.n_rows) > 0

    def merge(self, words: Ragged) -> Ragged:
        """Apply the merges to each word in rank order, breaking ties from left to right."""
        word_ids = words.row_of_item()
        finished = [(word_ids[:0], words.items[:0])]
        for word in np.flatnonzero(words.lengths > _LONG_WORD_LENGTH):
            tokens = self._merge_long(
                words.items[words.offsets[word] : words.offsets[word + 1]]
            )
            finished.append((np.full(len(tokens), word), tokens))

        is_short = (words.lengths <= _LONG_WORD_LENGTH)[word_ids]
        word_ids = word_ids[is_short]
        tokens = words.items[is_short]
        while len(tokens):
            is_first = is_run_start(word_ids)
            ranks = np.where(
                is_first[1:], _NO_MERGE, self._rank(tokens[:-1], tokens[1:])
            )
            ranks = np.append(ranks, _NO_MERGE)
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_first))[
                is_first.cumsum() - 1
            ]
            is_active = min_ranks != _NO_MERGE
            finished.append((word_ids[~is_active], tokens[~is_active]))

            pos = np.flatnonzero(is_active & (ranks == min_ranks))
            overlap_starts = np.maximum.accumulate(
                pos * is_run_start(pos - np.arange(len(pos)))
            )
            pos = pos[(pos - overlap_starts) % 2 == 0]
            tokens[pos], is_active[pos + 1] = self._made[ranks[pos]], False
            word_ids = word_ids[is_active]
            tokens = tokens[is_active]

        word_ids, tokens = map(np.concatenate, zip(*finished))
        order = np.argsort(word_ids, kind="stable")
        return Ragged.from_rows(word_ids[order], tokens[order], words.n_rows)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * self._n_tokens + right)
        return np.where(ranks < 0, _NO_MERGE, ranks)

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary no merge ranked below ``limits`` crosses.

        The merges that produced each pair are undone in reverse order. Each step exposes a smaller
        pair at the boundary, which must not have a merge that precedes the one just undone.
        """
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            crosses_boundary = self._rank(left, right) < limits
            compatible[pending[crosses_boundary]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = ~crosses_boundary & ((left_rank >= 0) | (right_rank >= 0))
            pending = pending[active]
            left_rank = left_rank[active]
            right_rank = right_rank[active]
            undo_left = left_rank > right_rank
            left = np.where(undo_left, self._right[left_rank], left[active])
            right = np.where(undo_left, right[active], self._left[right_rank])
            limits = np.where(undo_left, left_rank, right_rank + 1)
        return compatible

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves.

        Returns the edge index and the token at each node (-1 if none). A base symbol's node is its
        token id, and the n-th edge leads to node ``n_tokens + n``.
        """
        is_valid_merge = self._compatible(
            self._left, self._right, np.arange(len(self._made))
        )
        token_symbols = {
            token: [token] for token in np.flatnonzero(self._made_at < 0).tolist()
        }
        edges, terminal_tokens = {}, {}
        merges = np.column_stack([self._left, self._right, self._made])[is_valid_merge]
        for left, right, merged in merges.tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                node, *symbols = token_symbols[merged]
                for symbol in symbols:
                    edge = node * self._n_tokens + symbol
                    node = edges.setdefault(edge, self._n_tokens + len(edges))
                terminal_tokens[node] = merged
        token_by_node = np.full(self._n_tokens + len(edges), -1)
        token_by_node[list(terminal_tokens)] = list(terminal_tokens.values())
        return pd.Index(list(edges), dtype=np.int64), token_by_node

    def _longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each start offset, and its end offset."""
        tokens, token_ends = symbols[starts], starts + 1
        pending = np.flatnonzero(token_ends < ends)
        nodes, pos = tokens[pending], token_ends[pending]
        while len(pending):
            edges = self._edges.get_indexer(nodes * self._n_tokens + symbols[pos])
            nodes, pos = edges + self._n_tokens, pos + 1
            ids = self._token_at[nodes]
            is_token = ids >= 0
            tokens[pending[is_token]], token_ends[pending[is_token]] = (
                ids[is_token],
                pos[is_token],
            )
            active = (edges >= 0) & (pos < ends[pending])
            pending = pending[active]
            nodes = nodes[active]
            pos = pos[active]
        return tokens, token_ends

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """Merge one word using a heap and a linked list; -1 marks removed tokens and the end."""
        tokens = [*symbols.tolist(), -1]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        ranks = self._rank(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if (
                tokens[pos] != self._left[rank]
                or tokens[next_pos[pos]] != self._right[rank]
            ):
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._made[rank]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                pair = tokens[left] * self._n_tokens + tokens[right]
                if min(tokens[left], tokens[right]) >= 0 and pair in self._pairs:
                    heapq.heappush(heap, (self._pairs.get_loc(pair), left))
        return np.array([token for token in tokens if token >= 0])
