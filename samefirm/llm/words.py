"""Vectorized word splitting and 64-bit hashing for batches of texts, using flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from samefirm.functions.ragged import Ragged, spans

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def as_bytes(values: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of each string or binary value."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(offsets - offsets[0], items)


def as_binary(rows: Ragged) -> pa.Array:
    """Pack each row's items into one Arrow binary value."""
    offsets = pa.array(rows.offsets * rows.items.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(rows.items))
    return pa.Array.from_buffers(pa.binary(), rows.n_rows, [None, offsets, data])


def as_lists(rows: Ragged) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(rows.offsets, pa.int32()), rows.items)


def from_lists(lists: pa.Array) -> Ragged:
    """Convert an Arrow list array to a ragged array. Null lists become empty rows."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return Ragged.from_lengths(lengths, lists.flatten().to_numpy(zero_copy_only=False))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x04)


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    return (data | np.uint8(0x20)) - np.uint8(ord("a")) < 26


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def update_rolling_hashes(hashes: np.ndarray, next_items: np.ndarray) -> np.ndarray:
    """Return each sequence's polynomial rolling hash after appending one item."""
    return hashes * _GOLDEN_RATIO_64 + next_items


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix(chunks + remaining.view(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * spans(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` items by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix(hashes[:-step] + np.uint64(current_width)) + hashes[step:]
        current_width += step
    return hashes


class Words(NamedTuple):
    """Word ``n`` is ``text.items[starts[n]:ends[n]]``; ``offsets`` gives each text's first word."""

    text: Ragged
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        text = as_bytes(texts)
        return cls.from_mask(text, ~is_space(text.items))

    @classmethod
    def from_mask(cls, text: Ragged, in_word: np.ndarray) -> "Words":
        """Build words from runs of bytes set in ``in_word``. Words never cross text boundaries."""
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(text, starts.searchsorted(text.offsets), starts, ends)

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(
            self.offsets,
            hash_spans(self.text.items, self.starts, self.ends - self.starts),
        )

    def passages(self, word_mask: np.ndarray) -> pa.Array:
        """Return each text's runs of selected words as ``start`` and ``end`` code point offsets."""
        runs = Words.from_mask(Ragged(self.offsets, word_mask), word_mask)
        text_starts = np.repeat(self.text.offsets[:-1], np.diff(runs.offsets))
        continuations = np.flatnonzero(self.text.items & np.uint8(0xC0) == 0x80)
        bounds = [
            pos
            - text_starts
            - (
                continuations.searchsorted(pos)
                - continuations.searchsorted(text_starts)
            )
            for pos in (self.starts[runs.starts], self.ends[runs.ends - 1])
        ]
        return as_lists(
            Ragged(runs.offsets, pa.StructArray.from_arrays(bounds, ["start", "end"]))
        )
