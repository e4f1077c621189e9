"""Exact corpus counts of words, bigrams and extensions of selected phrases.

Texts are ASCII-lowercased and split into *segments* at punctuation and line breaks. A phrase is a
sequence of consecutive words in a segment, joined by single spaces. Counts are aggregated map-side
before the shuffle, so each task sends a phrase to its reducer at most once.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, xxhash64

from samefirm.functions.batches import rebatch_by_size, split_by
from samefirm.functions.ragged import Ragged
from samefirm.llm.corpus_counts import CorpusCounts, map_with_counts
from samefirm.llm.documents import SLICE_BYTES, staged
from samefirm.llm.words import Words, as_binary, as_bytes, mix, update_rolling_hashes

SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_DELIMITERS = b" \t"

# Minimum and maximum number of 64-bit slots in a Bloom filter, capping its size at 16 MB.
SIEVE_SLOTS = (1 << 10, 1 << 21)

_COUNT_SCHEMA = "lang string, phrase string, a long"
_BYTES_PER_PAIR = 8


class Sieve(NamedTuple):
    """A Bloom filter for a set of phrases that may be too large to send to tasks.

    There are no false negatives, and the false positive rate grows as the filter fills up. False
    positives also get exact counts, since a phrase passes either in every task or in none.
    """

    slots: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> "Sieve":
        """Build the filter from a materialized DataFrame of ``lang`` and ``phrase``."""
        n_slots = int(np.clip(1 << (phrases.count() // 2).bit_length(), *SIEVE_SLOTS))

        def compute_masks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, segments in _split_by_language(batches):
                starts = segments.words.offsets[:-1]
                sizes = np.diff(segments.words.offsets)
                for size, hashes in enumerate(segments.phrase_hashes(sizes.max()), 1):
                    slots, bits = _locate(hashes[starts[sizes == size]], n_slots)
                    yield pa.record_batch({"slot": slots, "bits": bits.view(np.int64)})

        texts = phrases.selectExpr("lang", "phrase AS text")
        masks = _with_seed(texts).mapInArrow(compute_masks, "slot long, bits long")
        slot_masks = masks.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
        slots = np.zeros(n_slots, np.uint64)
        slots[slot_masks["slot"].to_numpy()] = (
            slot_masks["bits"].to_numpy().view(np.uint64)
        )
        return cls(slots)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the phrase hashes that may be in the set."""
        slots, bits = _locate(hashes, len(self.slots))
        return self.slots[slots] & bits == bits


class _Pieces(NamedTuple):
    """The segmented words of a batch of texts in one language.

    ``room`` is the number of words from each word to the end of its segment, inclusive.
    """

    words: Words
    room: np.ndarray
    seed: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, seed: np.ndarray) -> "_Pieces":
        text = as_bytes(pc.ascii_lower(texts))
        kind_by_byte = np.zeros(256, np.uint8)
        kind_by_byte[list(WORD_DELIMITERS)], kind_by_byte[list(SEGMENT_DELIMITERS)] = (
            1,
            2,
        )
        kind = kind_by_byte.take(text.items)
        words = Words.from_mask(text, kind == 0)
        is_start = np.zeros(len(words.starts) + 1, bool)
        is_start[words.starts.searchsorted(np.flatnonzero(kind == 2))] = is_start[
            words.offsets
        ] = True
        bounds = np.flatnonzero(is_start)
        remaining_words = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(words.starts)
        )
        return cls(words, remaining_words, seed)

    def phrase_hashes(self, max_size: int) -> list[np.ndarray]:
        """Hash the n-gram starting at each word, for each n from 1 to ``max_size``.

        A hash is only valid where ``room`` is at least n.
        """
        word_hashes = self.words.hashes().items
        hashes = [self.seed]
        for step in range(max_size):
            hashes.append(
                update_rolling_hashes(hashes[-1], np.roll(word_hashes, -step))
            )
        return hashes[1:]

    def spellings(self) -> pa.Array:
        """Return each word as a string by slicing the text at word boundaries and dropping gaps."""
        bounds = np.append(np.column_stack([self.words.starts, self.words.ends]), 0)
        bounds[-1] = len(self.words.text.items)
        with_gaps = as_binary(Ragged(bounds, self.words.text.items)).view(pa.string())
        return with_gaps.take(2 * np.arange(len(self.room)))


def count_words(texts: DataFrame, min_count: int) -> DataFrame:
    """Count the words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase`` and the count ``a``. The empty phrase holds the total word count.
    """

    def select_words(segments: _Pieces) -> Iterator[tuple[int, np.ndarray]]:
        yield from ((size, np.arange(len(segments.room))) for size in (0, 1))

    return _count_phrases(texts, select_words, min_count)


def count_bigrams(texts: DataFrame, min_count: int) -> DataFrame:
    """Count frequent bigrams, with the same output schema as :func:`count_words`.

    Most bigrams are rare, so their hashes are counted first, in packed arrays across all languages.
    This gives an upper bound on each count, and only bigrams that pass are converted to strings.
    """

    def hash_bigrams(batch_texts: pa.Array) -> tuple[_Pieces, np.ndarray, np.ndarray]:
        segments = _Pieces.of(batch_texts, np.zeros(1, np.uint64))
        starts = np.flatnonzero(segments.room >= 2)
        return segments, starts, mix(segments.phrase_hashes(2)[-1][starts])

    def count_batch(batch: pa.RecordBatch, counts: CorpusCounts) -> pa.Table:
        lang_counts = []
        for group in split_by(batch, ["lang"]):
            segments, starts, hashes = hash_bigrams(group["text"])
            upper_bounds = counts.of(hashes)
            is_candidate = upper_bounds >= min(
                min_count, np.iinfo(upper_bounds.dtype).max
            )
            lang_counts.append(
                _count_batch_phrases(
                    group["lang"][0], segments.spellings(), 2, starts[is_candidate]
                )
            )
        return pa.Table.from_batches(lang_counts)

    documents = _with_seed(texts).withColumnRenamed("seed", "doc_id")
    partial_counts = map_with_counts(
        documents,
        lambda batch_texts: hash_bigrams(batch_texts)[-1],
        count_batch,
        _COUNT_SCHEMA,
        _BYTES_PER_PAIR,
    )
    return _aggregate_frequent_phrases(partial_counts, min_count)


def count_extensions(
    texts: DataFrame,
    base_phrases: Sieve,
    bigrams: Sieve,
    max_words: int,
    min_count: int,
) -> DataFrame:
    """Count frequent phrases that extend one of ``base_phrases`` by a single word.

    The word may be prepended or appended. An extension can only be frequent if the word and its
    neighbour form one of the frequent ``bigrams``. The output schema matches :func:`count_words`.
    """

    def select_extensions(segments: _Pieces) -> Iterator[tuple[int, np.ndarray]]:
        hashes = segments.phrase_hashes(max_words - 1)
        for size in range(3, max_words + 1):
            is_base = base_phrases.passes(hashes[size - 2])
            starts = np.flatnonzero(
                (segments.room >= size) & (is_base | np.roll(is_base, -1))
            )
            yield size, starts[
                bigrams.passes(hashes[1][starts])
                & bigrams.passes(hashes[1][starts + size - 2])
            ]

    return _count_phrases(texts, select_extensions, min_count)


def _count_phrases(
    texts: DataFrame,
    select: Callable[[_Pieces], Iterator[tuple[int, np.ndarray]]],
    min_count: int,
) -> DataFrame:
    """Count the phrases that ``select`` yields as (size, start word indices) tuples."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, segments in _split_by_language(batches):
            words = segments.spellings()
            yield from (
                _count_batch_phrases(lang, words, size, starts)
                for size, starts in select(segments)
            )

    return _aggregate_frequent_phrases(
        _with_seed(texts).mapInArrow(count_partition, _COUNT_SCHEMA), min_count
    )


def _count_batch_phrases(
    lang: pa.Scalar, words: pa.Array, size: int, starts: np.ndarray
) -> pa.RecordBatch:
    phrases, counts = [""], [len(starts)]
    if size:
        parts = (words.take(starts + step) for step in range(size))
        phrases, counts = (
            pc.binary_join_element_wise(*parts, " ").value_counts().flatten()
        )
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(phrases)), "phrase": phrases, "a": counts}
    )


def _aggregate_frequent_phrases(partial_counts: DataFrame, min_count: int) -> DataFrame:
    counts = partial_counts.groupBy("phrase", "lang").agg(F.sum("a").alias("a"))
    return staged(counts.where(col("a") >= min_count), "phrase-counts")


def _with_seed(texts: DataFrame) -> DataFrame:
    return texts.select("lang", "text", xxhash64("lang").alias("seed"))


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, _Pieces]]:
    for batch in rebatch_by_size(batches, SLICE_BYTES):
        for group in split_by(batch, ["lang"]):
            seed = group["seed"][:1].to_numpy().view(np.uint64)
            yield group["lang"][0], _Pieces.of(group["text"], seed)


def _locate(hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter slot and two-bit mask for each phrase hash."""
    hashes, one = mix(hashes), np.uint64(1)
    bits = one << (hashes >> np.uint64(58)) | one << (
        hashes >> np.uint64(52) & np.uint64(63)
    )
    return (hashes & np.uint64(n_slots - 1)).view(np.int64), bits
