"""Quality filters based on duplicate lines and word n-grams within a document.

Documents are evaluated independently, so no shuffle is needed. N-grams are identified by a 64-bit
rolling hash, extended by one word per length. An n-gram can only be a duplicate if its prefix is,
so each successive length scans fewer positions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lit,
    map_from_arrays,
    transform,
    when,
)

from samefirm.functions.ragged import Ragged, spans
from samefirm.llm.documents import text_udf
from samefirm.llm.words import Words, update_rolling_hashes

SYMBOLS = b"#*$%&|<>"
# Maximum repeat coverage for each n-gram length (Rae et al., 2021).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
WINDOW_WORDS = 3

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_COLUMNS), "dup_ngram_chars array<long>"]
)
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class RepetitionRules:
    """Rules that reject documents that are too short or too repetitive.

    Words are split on ASCII whitespace and lines on line feeds only. A *repeat* is an n-gram or
    non-blank line that duplicates an earlier one in the same document. *Coverage* is the fraction
    of all word code points that fall within repeats.

    Attributes:
        min_words: Minimum word count required to keep a document.
        repeat_percent: Maximum percentage of words in duplicate 3-grams, including first occurrences.
        line_limit: Maximum coverage by repeated lines.
        ngram_limits: Maximum coverage by repeated n-grams, keyed by n-gram length.
    """

    min_words: int = 50
    repeat_percent: int = 50
    line_limit: float = 0.2
    ngram_limits: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)

    def __post_init__(self):
        if min(self.ngram_limits, default=0) < 1:
            raise ValueError(
                "ngram_limits needs at least one length, and all must be positive"
            )

    def assess(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, counts, coverage ratios and rule results for each row.

        The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
        ``n_repeat_words``. ``base_failed`` is true if ``too_short`` or ``repeated_words`` fails,
        ``failed_rules`` lists all failures, and ``kept`` is true if there are none; limits are
        inclusive. Null or blank text has all-zero metrics and fails as too short. Text is never
        truncated, and duplicate rows produce identical results.
        """
        metrics = col("measures")
        failures = self._failures(metrics)
        failed_rules = array_compact(
            array(*(when(f, name) for name, f in failures.items()))
        )
        ngram_coverage = transform(
            metrics["dup_ngram_chars"], lambda n: _coverage_ratio(n, metrics)
        )
        return documents.select("doc_id", self._measures().alias("measures")).select(
            "doc_id",
            *(metrics[name].alias(name) for name in _COUNT_COLUMNS[:-1]),
            (failures["too_short"] | failures["repeated_words"]).alias("base_failed"),
            (F.size(failed_rules) == 0).alias("kept"),
            _coverage_ratio(metrics["dup_line_chars"], metrics).alias("line_coverage"),
            map_from_arrays(lit(list(self.ngram_limits)), ngram_coverage).alias(
                "ngram_coverage"
            ),
            failed_rules.alias("failed_rules"),
        )

    def drop_repetitive(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass :meth:`assess`, preserving all columns."""
        return documents.where(~greatest(*self._failures(self._measures()).values()))

    def locate(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``repeats``, the spans that count toward coverage.

        Each span is a maximal run of words within repeated lines or n-grams, given as code point
        offsets ``start`` and ``end`` (exclusive) into the full text. Null or blank text has no spans.
        """
        return documents.select(
            "doc_id", text_udf(self._locate, _SPANS_SCHEMA).alias("repeats")
        )

    def _locate(self, texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        min_size = min(self.ngram_limits)
        # Longer repeats consist of shorter ones, so only the minimum n-gram length is needed.
        *_, (_, _, repeat_starts) = _find_duplicate_ngrams(words.hashes(), min_size)
        repeat_mask = _build_coverage_mask(repeat_starts, min_size, len(words.starts))
        lines = Words.from_mask(words.text, words.text.items != ord("\n"))
        _, _, repeated_lines = next(_find_duplicate_ngrams(lines.hashes(), 1))
        starts, ends = words.starts.searchsorted(
            [lines.starts[repeated_lines], lines.ends[repeated_lines]]
        )
        repeat_mask[spans(starts, ends - starts)] = True
        return words.passages(repeat_mask)

    def _failures(self, metrics: Column) -> dict[str, Column]:
        n_words = metrics["n_words"]
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * metrics["n_repeat_words"]
            > self.repeat_percent * n_words,
            "repeated_lines": _coverage_ratio(metrics["dup_line_chars"], metrics)
            > self.line_limit,
            **{
                f"repeated_{size}_grams": _coverage_ratio(
                    metrics["dup_ngram_chars"][i], metrics
                )
                > limit
                for i, (size, limit) in enumerate(self.ngram_limits.items())
            },
        }

    def _measures(self) -> Column:
        return text_udf(self._measure, _METRICS_SCHEMA)

    def _measure(self, texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        text_bytes = words.text.items
        word_chars = _sums(
            text_bytes & np.uint8(0xC0) != 0x80, words.starts, words.ends
        )

        def sum_per_text(
            values: np.ndarray, offsets: np.ndarray = words.offsets
        ) -> np.ndarray:
            return _sums(values, offsets[:-1], offsets[1:])

        lines = Words.from_mask(words.text, text_bytes != ord("\n"))
        line_chars = _sums(
            word_chars, *words.starts.searchsorted([lines.starts, lines.ends])
        )
        _, _, repeated_lines = next(_find_duplicate_ngrams(lines.hashes(), 1))
        line_chars *= _build_coverage_mask(repeated_lines, 1, len(line_chars))

        ngram_chars = {}
        max_size = max(WINDOW_WORDS, *self.ngram_limits)
        for size, duplicate_starts, repeat_starts in _find_duplicate_ngrams(
            words.hashes(), max_size
        ):
            if size == WINDOW_WORDS:
                n_repeat_words = sum_per_text(
                    _build_coverage_mask(duplicate_starts, size, len(word_chars))
                )
            if size in self.ngram_limits:
                ngram_chars[size] = sum_per_text(
                    word_chars
                    * _build_coverage_mask(repeat_starts, size, len(word_chars))
                )
        chars_by_size = np.column_stack(
            [ngram_chars[size] for size in self.ngram_limits]
        )

        symbol_positions = np.flatnonzero(
            np.isin(np.arange(256), list(SYMBOLS))[text_bytes]
        )
        columns = [
            np.diff(words.offsets),
            sum_per_text(word_chars),
            np.diff(symbol_positions.searchsorted(words.text.offsets)),
            sum_per_text(line_chars > 0, lines.offsets),
            n_repeat_words,
            sum_per_text(line_chars, lines.offsets),
            Ragged(
                len(ngram_chars) * np.arange(len(texts) + 1), chars_by_size.ravel()
            ).to_arrow(),
        ]
        return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "dup_ngram_chars"])


def _coverage_ratio(n_chars: Column, metrics: Column) -> Column:
    return n_chars / greatest(metrics["word_chars"], lit(1))


def _find_duplicate_ngrams(
    items: Ragged, max_size: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length and its within-text duplicate n-gram starts, with and without first occurrences."""
    rows = items.row_of_item()
    starts = np.arange(len(items.items))
    hashes = rows.view(np.uint64)
    n_remaining = items.offsets[rows + 1] - starts
    for size in range(1, max_size + 1):
        in_bounds = n_remaining[starts] >= size
        starts = starts[in_bounds]
        hashes = update_rolling_hashes(
            hashes[in_bounds], items.items[starts + size - 1]
        )
        # factorize assigns codes in order of first occurrence.
        codes, _ = pd.factorize(hashes)
        is_repeat = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        has_duplicate = np.bincount(codes)[codes] > 1
        yield size, starts[has_duplicate], starts[is_repeat]
        starts = starts[has_duplicate]
        hashes = hashes[has_duplicate]


def _build_coverage_mask(starts: np.ndarray, size: int, n_items: int) -> np.ndarray:
    covered = np.zeros(n_items, bool)
    for offset in range(size):
        covered[starts + offset] = True
    return covered


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.int32)
    np.cumsum(values, dtype=np.int32, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]).astype(np.int64)
