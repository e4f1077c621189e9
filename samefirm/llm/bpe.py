"""Encode and decode documents with a BPE tokenizer that uses an end-of-word suffix.

Results match the ``tokenizers`` library. Its normalizer and pre-tokenizer split each uncached piece
of text into words, so Unicode handling is identical. :mod:`samefirm.llm.merges` does the encoding.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, rtrim
from tokenizers import Tokenizer

from samefirm.functions.ragged import Ragged
from samefirm.llm.documents import text_udf
from samefirm.llm.merges import MergeTable
from samefirm.llm.pieces import (
    ENCODING_SLICE_BYTES,
    added_tokens_are_split_safe,
    cached_encoder,
    pretokenize,
    read_tokenizer_definition,
)
from samefirm.llm.words import as_lists

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CODE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)
# Added tokens are represented by single-character placeholder words, starting at this code point.
_FIRST_ADDED_CODE = 0x200
_PROBE_TEXT = "One two,  three's.\n4.5\tend"


class BpeCodec:
    """BPE tokenizer loaded from a ``tokenizers`` file, which only the driver needs to read."""

    def __init__(self, path: str):
        definition = read_tokenizer_definition(path)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        ids = model["vocab"] | {token["content"]: token["id"] for token in added_tokens}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._tokens = [None] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            self._tokens[token_id] = token
        self._spellings = pa.array(self._tokens, pa.string())

        stub_definition = definition | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        splitter = Tokenizer.from_str(
            json.dumps(stub_definition | {"added_tokens": []})
        )
        self._normalizer = splitter.normalizer
        self._pre_tokenizer = splitter.pre_tokenizer
        contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = {
            text: chr(_FIRST_ADDED_CODE + n) for n, text in enumerate(contents)
        }
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, contents)) or '(?!)'})"
        )
        self._check_supported(definition)

        # Token id by code point: row 0 within a word, row 1 at the end of a word.
        self._symbols = np.zeros((2, _FIRST_ADDED_CODE + len(added_tokens)), np.int64)
        self._symbols[:, _FIRST_ADDED_CODE:] = [ids[text] for text in contents]
        for code in _BYTE_OF_CODE:
            self._symbols[:, code] = ids[chr(code)], ids[chr(code) + self._word_end]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        )
        self.merges = MergeTable(merges, len(self._tokens))

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each row's full text (empty for null text).

        No special tokens are added, but any that appear literally in the text are recognised.
        """
        encode = cached_encoder(documents.sparkSession, lambda: self.encode_pieces)
        ids = text_udf(
            lambda texts: as_lists(encode(texts)), "array<int>", ENCODING_SLICE_BYTES
        )
        return documents.select("doc_id", ids.alias("ids"))

    def decode(self, encoded: DataFrame, readable: bool = False) -> DataFrame:
        """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``.

        Tokens are joined with single spaces, as in the library, or into words if ``readable`` is
        set. Null and unknown ids are skipped, and a null array decodes to an empty string.
        """
        vocab = (
            pa.array(map(self._as_bytes, self._tokens)) if readable else self._spellings
        )

        @arrow_udf("binary")
        def decode_batch(ids: pa.Array) -> pa.Array:
            return _lookup_and_concat(
                vocab.cast(pa.binary()), ids, b"" if readable else b" "
            )

        text = rtrim(make_valid_utf8(decode_batch("ids").cast("string")))
        return encoded.select("doc_id", text.alias("decoded"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in a single pass, returning ``doc_id``, ``ids`` and ``decoded``."""
        encode = cached_encoder(documents.sparkSession, lambda: self.encode_pieces)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = as_lists(encode(texts))
            decoded = _lookup_and_concat(self._spellings, ids, " ")
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

        result = text_udf(
            round_trip_batch, "ids array<int>, decoded string", ENCODING_SLICE_BYTES
        )
        return documents.select("doc_id", result.alias("result")).select(
            "doc_id", "result.*"
        )

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        """Return the token ids for each piece of text. Runs on the executors."""
        words_by_piece = [self._words(piece) for piece in pieces]
        words = list(chain.from_iterable(words_by_piece))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = Ragged.from_lengths(lengths, self._symbols[0, code_points])
        word_ends = symbols.offsets[1:] - 1
        symbols.items[word_ends] = self._symbols[1, code_points[word_ends]]
        tokens = self.merges.encode(symbols)
        piece_offsets = np.cumsum([0, *map(len, words_by_piece)])
        return Ragged(tokens.offsets[piece_offsets], tokens.items)

    def _words(self, piece: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(piece):
            if part in self._added:
                words.append(self._added[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _as_bytes(self, token: str | None) -> bytes | None:
        if token is None:
            return None
        if token in self._added:
            return f"{token} ".encode()
        stem = token.removesuffix(self._word_end)
        return stem.translate(_BYTE_OF_CODE).encode("latin-1") + b" " * (stem != token)

    def _check_supported(self, definition: dict) -> None:
        model = definition["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        pieces = [
            piece.decode()
            for piece in pretokenize(pa.array([_PROBE_TEXT])).items.to_pylist()
        ]
        if not (
            self._word_end
            and definition["pre_tokenizer"]
            and not definition["decoder"]
            and not any(model.get(option) for option in unsupported)
            and added_tokens_are_split_safe(definition)
            and self._words(_PROBE_TEXT)
            == [word for piece in pieces for word in self._words(piece)]
        ):
            raise ValueError(
                "expected a byte-level BPE with word ends that splits at white space"
            )


def _lookup_and_concat(
    vocab: pa.Array, ids: pa.Array, separator: str | bytes
) -> pa.Array:
    """Look up each list of ids in ``vocab`` and join the tokens with ``separator``."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    in_vocab = np.append(vocab.is_valid().to_numpy(zero_copy_only=False), False)
    rows = Ragged.from_lengths(ids.value_lengths().fill_null(0).to_numpy(), flat_ids)
    is_known = in_vocab[flat_ids.clip(-1, len(vocab))]
    if not is_known.all():
        rows = Ragged(rows.offsets, np.where(is_known, flat_ids, -1)).without(-1)
    return pc.binary_join(
        as_lists(Ragged(rows.offsets, vocab.take(rows.items))), separator
    )
