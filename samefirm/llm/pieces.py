"""Cached tokenization that encodes each distinct piece of text once.

A tokenizer splits text on a pattern before applying merges, so text can be pre-tokenized wherever
that pattern is guaranteed to split. Most of the resulting pieces are previously seen words.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from samefirm.functions.ragged import Ragged
from samefirm.llm.words import as_binary, as_bytes, is_ascii_letter, is_space

# Bytes of text encoded per batch. Each batch scans the whole cache, so avoid small batches.
ENCODING_SLICE_BYTES = 4_000_000
CACHE_BYTES = 48_000_000

PieceEncoder = Callable[[list[str]], Ragged]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(path: str) -> dict:
    """Load a ``tokenizers`` JSON file with truncation and padding disabled."""
    return json.loads(Path(path).read_text("utf-8")) | {
        "truncation": None,
        "padding": None,
    }


def pretokenize(texts: pa.Array) -> Ragged:
    """Split each text before whitespace runs and between a letter and a period or comma."""
    text = as_bytes(texts)
    data, space = text.items, is_space(text.items)
    punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space[1:] & ~space[:-1]) | (
        punctuation[1:] & is_ascii_letter(data[:-1])
    )
    # The run may have started with non-ASCII whitespace, whose UTF-8 lead byte is C2 or E1 to E3.
    is_boundary[2:][data[:-1] == 0xC2] = False
    is_boundary[3:][data[:-2] - np.uint8(0xE1) <= 2] = False
    is_boundary[text.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Ragged(bounds.searchsorted(text.offsets), as_binary(Ragged(bounds, data)))


def added_tokens_are_split_safe(definition: dict) -> bool:
    """Return whether every added token fits in one piece and matches regardless of context."""
    added_tokens = definition["added_tokens"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    has_no_flags = not any(token[flag] for token in added_tokens for flag in flags)
    return has_no_flags and len(pretokenize(contents).items) == len(added_tokens)


class PieceCache:
    """Encodes texts, caching the token ids of their pieces in about ``capacity`` bytes.

    When full, the cache evicts the newest half of its entries, as common pieces tend to come early.
    """

    def __init__(self, encode_pieces: PieceEncoder, capacity: int = CACHE_BYTES):
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._pieces = pa.array([], pa.binary())
        self._ids = Ragged(np.zeros(1, np.int64), np.empty(0, np.int32))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        offsets, pieces = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        rows = self._rows_of(dict_encoded.dictionary)
        indices, lengths = self._ids.locate(rows[dict_encoded.indices.to_numpy()])
        return Ragged(np.append(0, lengths.cumsum())[offsets], self._ids.items[indices])

    def _rows_of(self, pieces: pa.Array) -> np.ndarray:
        offsets, ids = self._ids
        if self._pieces.nbytes + offsets.nbytes + ids.nbytes > self._capacity:
            self._pieces = self._pieces[: len(self._pieces) // 2]
            offsets = offsets[: len(self._pieces) + 1]

        rows = np.full(len(pieces) + 1, -1)
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        rows[input_indices] = np.arange(len(self._pieces))
        misses = np.flatnonzero(rows[:-1] < 0)
        rows[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = pieces.take(misses)
        encoded = self._encode_pieces(
            new_pieces.cast(pa.string()).to_numpy(False).tolist()
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._ids = Ragged(
            np.append(offsets, offsets[-1] + encoded.offsets[1:]),
            np.append(ids[: offsets[-1]], encoded.items.astype(np.int32)),
        )
        return rows


def cached_encoder(
    spark: SparkSession, encoder_factory: Callable[[], PieceEncoder]
) -> Callable[[pa.Array], Ragged]:
    """Return a function that encodes texts to token ids, reusing its cache across tasks.

    Python workers keep broadcast values between tasks, so each worker builds one cache in its own
    copy of an empty broadcast dict. Losing the cache affects performance but not results.
    """
    worker_state = spark.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> Ragged:
        if "cache" not in worker_state.value:
            worker_state.value["cache"] = PieceCache(encoder_factory())
        return worker_state.value["cache"].encode(texts)

    return encode
