"""Passage-level deduplication with a sparse suffix array over words.

Each window of ``min_words`` words selects one suffix: the one whose leading n-gram (its anchor)
has the minimum hash. Selection depends only on the window, so all copies of a passage select the
same suffixes, about one in 17. Suffixes with a unique anchor cannot match and are dropped. The
rest are bucketed by anchor, sorted and compared with their neighbours, and the matches are
extended left and right. Matches of successive anchors overlap and are merged into full passages.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, pmod, posexplode, struct, xxhash64

from samefirm.functions.batches import to_single_batch, rebatch_by_size
from samefirm.functions.ragged import Ragged, spans
from samefirm.llm.corpus_counts import CorpusCounts, group_round_robin, map_with_counts
from samefirm.llm.documents import (
    ROW_BYTES,
    SLICE_BYTES,
    select_id_and_text,
    partition_count,
    row_key,
    staged,
)
from samefirm.llm.sparse_suffixes import extend_matches, find_minimisers
from samefirm.llm.words import (
    Words,
    as_binary,
    as_bytes,
    as_lists,
    hash_windows,
    is_run_start,
)
from samefirm.operators.skew import join_many_to_one

BUCKET_BYTES = 4_000_000

_SUFFIX_SCHEMA = (
    "doc_id long, text_hash long, position long, anchor long, context binary,"
    " first_window long, windows array<long>"
)
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, cut_start long, cut_end long"
)
_PASSAGES_SCHEMA = "array<struct<start: long, end: long>>"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long,"
    f" repeated {_PASSAGES_SCHEMA}, removed {_PASSAGES_SCHEMA}, text string"
)


@dataclass(frozen=True)
class SuffixDedup:
    """Removes all but the first occurrence of every passage of at least ``min_words`` words.

    Words are split on ASCII whitespace. Anchors are compared by a 64-bit hash and each context
    word by a 32-bit hash. An anchor with more than ``crowded_above`` suffixes is a hot key: its
    suffixes are distributed by window hash instead of sorted in one task, with the same result.
    """

    min_words: int = 50
    crowded_above: int = 50_000

    def __post_init__(self):
        if self.min_words < 2:
            raise ValueError("min_words must be at least 2")

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``repeated`` and ``removed`` passages with
        their word counts, and deduplicated ``text``.

        A passage is repeated if it also occurs elsewhere, in the same document or another, and
        removed if it has an earlier occurrence, ordered by id (nulls last), text hash and position.
        Passages are end-exclusive code point ranges and are removed with their trailing whitespace.
        Null text is returned as an empty string. Rows with the same id and text count as one
        document and get identical results. Texts are searched in full, regardless of length.
        """
        texts = select_id_and_text(documents)
        bytes_per_suffix = 3 * (self._margin + 2)
        candidates = map_with_counts(
            texts, self._anchors, self._suffixes, _SUFFIX_SCHEMA, bytes_per_suffix
        )
        suffixes = staged(candidates, "suffixes")

        n_bytes = suffixes.count() * (8 * self._margin + ROW_BYTES)
        n_buckets = partition_count(suffixes, n_bytes, BUCKET_BYTES)
        bucketed = (
            suffixes.where("size(windows) = 0")
            .drop("first_window", "windows")
            .withColumn("bucket", pmod(xxhash64("anchor"), n_buckets))
        )
        bucket_matches = group_round_robin(bucketed, "bucket", n_buckets).applyInArrow(
            lambda bucket: self._match_bucket(to_single_batch(bucket)), _MATCH_SCHEMA
        )
        matches = (
            bucket_matches.union(self._match_crowded(suffixes))
            .groupBy(struct("doc_id", "text_hash").alias("key"))
            .agg(
                collect_set(struct("start", "end", "cut_start", "cut_end")).alias(
                    "matches"
                )
            )
        )
        joined = texts.withColumn("key", row_key()).join(
            staged(matches, "matches"), "key", "left"
        )
        return joined.drop("key").mapInArrow(
            lambda batches: map(
                _remove_duplicate_passages, rebatch_by_size(batches, SLICE_BYTES)
            ),
            _RESULT_SCHEMA,
        )

    @property
    def _margin(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.min_words * 5 // 8

    def _retain(self, words: Ragged) -> tuple[np.ndarray, np.ndarray, Ragged]:
        """Return each selected suffix's position and anchor, and the windows that selected it."""
        ngrams = hash_windows(words.items, self.min_words - self._margin)
        windows = spans(
            words.offsets[:-1], np.maximum(words.lengths - self.min_words + 1, 0)
        )
        minimisers = find_minimisers(ngrams, self._margin + 1)[windows]
        run_starts = np.flatnonzero(is_run_start(minimisers))
        positions = minimisers[run_starts]
        return (
            positions,
            ngrams[positions],
            Ragged(np.append(run_starts, len(windows)), windows),
        )

    def _anchors(self, texts: pa.Array) -> np.ndarray:
        return self._retain(Words.between_spaces(texts).hashes())[1]

    def _suffixes(self, batch: pa.RecordBatch, counts: CorpusCounts) -> pa.Table:
        """Return suffixes of repeated anchors with their context, or window hashes for hot keys."""
        words = Words.between_spaces(batch["text"]).hashes()
        margin = self._margin
        positions, anchors, windows = self._retain(words)
        frequencies = counts.of(anchors)
        repeated = np.flatnonzero(frequencies > 1)
        positions = positions[repeated]
        is_hot = frequencies[repeated] > self.crowded_above
        rows = words.offsets.searchsorted(positions, "right") - 1

        short_hashes = np.maximum(words.items.astype(np.uint32), 1)
        padded = np.insert(short_hashes, np.repeat(words.offsets, margin), 0)
        left_starts = (positions + rows * margin)[~is_hot]
        contexts = sliding_window_view(padded, margin)[
            left_starts[:, None] + [0, self.min_words]
        ]

        hot_starts = windows.items[windows.locate(repeated[is_hot])[0]]
        hashes = hash_windows(
            words.items if is_hot.any() else words.items[:0], self.min_words
        )
        n_windows = windows.lengths[repeated] * is_hot
        return pa.table(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "position": positions - words.offsets[rows],
                "anchor": anchors[repeated].view(np.int64),
                "context": as_binary(
                    Ragged.from_lengths(2 * margin * ~is_hot, contexts.ravel())
                ),
                "first_window": windows.items[windows.offsets[repeated]]
                - words.offsets[rows],
                "windows": as_lists(
                    Ragged.from_lengths(n_windows, hashes[hot_starts].view("i8"))
                ),
            }
        )

    def _match_bucket(self, suffixes: pa.RecordBatch) -> pa.Table:
        """Return each suffix's word ranges covered by any match and by earlier matches."""
        sort_keys = [
            (name, "ascending") for name in ("doc_id", "text_hash", "position")
        ]
        order = pc.sort_indices(suffixes, sort_keys).to_numpy()
        keys = [
            suffixes["doc_id"].is_null(),
            *(suffixes[name].fill_null(0) for name, _ in sort_keys),
        ]
        key_changes = [
            is_run_start(key.to_numpy(zero_copy_only=False)[order]) for key in keys
        ]
        ranks = np.empty(len(order), np.int64)
        ranks[order] = np.logical_or.reduce(key_changes).cumsum()

        contexts = (
            as_bytes(suffixes["context"]).items.view(np.uint32).reshape(len(ranks), -1)
        )
        any_match, earlier_match = extend_matches(
            suffixes["anchor"].to_numpy(), contexts, ranks
        )
        starts = suffixes["position"].to_numpy()
        ends = starts + self.min_words - self._margin
        has_earlier_match = earlier_match.left >= 0
        return pa.table(
            {
                "doc_id": suffixes["doc_id"],
                "text_hash": suffixes["text_hash"],
                "start": starts - any_match.left,
                "end": ends + any_match.right,
                "cut_start": (starts - earlier_match.left) * has_earlier_match,
                "cut_end": (ends + earlier_match.right) * has_earlier_match,
            }
        ).filter(any_match.left >= 0)

    def _match_crowded(self, suffixes: DataFrame) -> DataFrame:
        """Find matches for hot anchors, aggregating identical windows before the shuffle."""
        location_expr = "struct(doc_id IS NULL, doc_id, text_hash, first_window + n AS start) AS place"
        exploded = suffixes.select("*", posexplode("windows").alias("n", "window"))
        windows = exploded.selectExpr("window", location_expr)
        repeated = (
            windows.groupBy("window")
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .where("first != last")
        )
        return join_many_to_one(
            windows, staged(repeated, "repeated-windows"), ["window"]
        ).selectExpr(
            "place.doc_id",
            "place.text_hash",
            "place.start",
            f"place.start + {self.min_words}",
            "place.start",
            f"place.start + if(place = first, 0, {self.min_words})",
        )


def _build_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return depth.cumsum()[:size] > 0


def _remove_duplicate_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words.between_spaces(batch["text"])
    n_words, text = len(words.starts), words.text
    doc_offsets = np.repeat(
        words.offsets[:-1], batch["matches"].value_lengths().fill_null(0)
    )
    bounds = [
        doc_offsets + field.to_numpy() for field in batch["matches"].flatten().flatten()
    ]
    is_repeated = _build_coverage_mask(*bounds[:2], n_words)
    is_removed = _build_coverage_mask(*bounds[2:], n_words)

    removed_indices = np.flatnonzero(is_removed)
    text_ends = text.offsets[words.offsets.searchsorted(removed_indices, "right")]
    span_ends = np.minimum(
        np.append(words.starts, len(text.items))[removed_indices + 1], text_ends
    )
    removed_bytes = spans(
        words.starts[removed_indices], span_ends - words.starts[removed_indices]
    )
    deduplicated = Ragged(
        text.offsets - removed_bytes.searchsorted(text.offsets),
        np.delete(text.items, removed_bytes),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.offsets),
            "repeated_words": np.diff(
                np.flatnonzero(is_repeated).searchsorted(words.offsets)
            ),
            "removed_words": np.diff(removed_indices.searchsorted(words.offsets)),
            "repeated": words.passages(is_repeated),
            "removed": words.passages(is_removed),
            "text": as_binary(deduplicated).cast(pa.string()),
        }
    )
