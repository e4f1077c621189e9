"""Metaphone (Philips, 1990) and Soundex encoders, which map similar-sounding words to one code."""

import unicodedata
from collections.abc import Callable
from functools import cache, partial
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    regexp_replace,
    split,
    transform,
)
from pyspark.sql.types import StringType

from samefirm.functions.ragged import Ragged
from samefirm.functions.text import map_distinct, empty_if_null

# Maps a column of space-separated lowercase words to phonetic codes, preserving spaces.
PhoneticEncoder = Callable[[Column], Column]

# Prefixes whose first letter is silent.
SILENT_PREFIXES = ("kn", "gn", "pn", "wr", "ae")

# Words are delimited by "^" and "$", and "." represents any character outside a-z.
_NON_VOWELS = "bcdfghjklmnpqrstvwxyz."

# Each rule is (lookbehind, pattern, lookahead, code). Spaces separate the character classes for
# consecutive positions. At each position, the first matching rule consumes its pattern.
# A multi-letter pattern cannot start inside another one.
METAPHONE_RULES = (
    *(("^", vowel, "", vowel.upper()) for vowel in "aeiou"),
    ("m", "b", "$", ""),
    ("", "c h", "", "X"),
    ("", "c", "i a", "X"),
    ("", "c eiy", "", "S"),
    ("", "c", "", "K"),
    ("", "d g eiy", "", "J"),
    ("", "d", "", "T"),
    ("", "g", "eiy", "J"),
    ("", "g h", _NON_VOWELS, ""),
    ("", "g n", "$", ""),
    ("", "g", "", "K"),
    ("aeiou", "h", f"{_NON_VOWELS}$", ""),
    ("c", "k", "", ""),
    ("", "p h", "", "F"),
    ("", "q", "", "K"),
    ("", "s h", "", "X"),
    *(("", letter, "i ao", "X") for letter in "st"),
    ("", "t h", "", "0"),
    ("", "t", "c h", ""),
    ("", "v", "", "F"),
    ("^", "w h", "", "W"),
    *(("", letter, f"{_NON_VOWELS}$", "") for letter in "wy"),
    *(("^", "x", lookahead, "X") for lookahead in ("h", "i ao")),
    ("^", "x", "", "S"),
    ("", "x", "", "KS"),
    ("", "z", "", "S"),
    *(("", consonant, "", consonant.upper()) for consonant in "bfhjklmnprstwy"),
)


@cache
def _build_ascii_mask(choices: str) -> np.ndarray:
    return np.isin(np.arange(128), list(choices.encode()))


def _prepare_words(words: pa.Array) -> pa.Array:
    """Apply NFKD, drop silent first letters and convert to the ``METAPHONE_RULES`` notation."""
    is_non_ascii = pc.invert(pc.string_is_ascii(words))
    decomposed = map_distinct(
        words.filter(is_non_ascii), partial(unicodedata.normalize, "NFKD")
    )
    words = pc.replace_with_mask(words.cast(pa.string()), is_non_ascii, decomposed)
    words = pc.replace_substring_regex(words, "[^a-z]", ".")
    has_silent_prefix = pc.is_in(
        pc.utf8_slice_codeunits(words, 0, 2), pa.array(SILENT_PREFIXES)
    )
    words = pc.if_else(has_silent_prefix, pc.utf8_slice_codeunits(words, 1), words)
    return pc.binary_join_element_wise("^", words, "$", "")


def _encode_words(words: pa.Array) -> pa.Array:
    """Return each word's Metaphone code. Each rule is vectorized across all words."""
    delimited = _prepare_words(words)
    letters = np.frombuffer(
        "".join(delimited.to_numpy(zero_copy_only=False)).encode(), np.uint8
    )
    # Skip a letter if the next one is the same, except for "c".
    pending = letters * ((letters != np.roll(letters, -1)) | (letters == ord("c")))
    rule_ids = np.zeros(len(letters), np.int8)
    is_consumed = np.zeros(len(letters), bool)
    for rule_id, (before, pattern, after, _) in enumerate(METAPHONE_RULES, 1):
        positions = np.flatnonzero(pending == ord(pattern[0]))
        for offset, choices in enumerate(
            f"{before} {pattern} {after}".split(), -bool(before)
        ):
            positions = positions[
                _build_ascii_mask(choices).take(letters.take(positions + offset))
            ]
        rule_ids[positions], pending[positions] = rule_id, 0
        is_consumed[positions + np.arange(1, len(pattern.split()))[:, None]] = True
    codes = pa.array(["", *(code for *_, code in METAPHONE_RULES)]).take(
        rule_ids * ~is_consumed
    )
    codes_by_word = Ragged.from_lengths(pc.binary_length(delimited).to_numpy(), codes)
    return pc.binary_join(codes_by_word.to_arrow(), "")


def metaphone_batch(texts: pa.Array) -> pa.Array:
    """Compute :func:`metaphone` for an Arrow array with no nulls."""
    words = pc.split_pattern(texts, " ")
    distinct = words.flatten().dictionary_encode()
    codes = _encode_words(distinct.dictionary).take(distinct.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, codes), " ")


def _metaphone_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Encode batches as an iterator UDF, so its eval type differs from the Unicode normalizer's.

    Spark collapses all projections between two Python UDFs of the same eval type, and then
    recomputes a cleaned column every time it is referenced.
    """
    return map(metaphone_batch, batches)


def metaphone(words: Column | str) -> Column:
    """Return the Metaphone code of each space-separated lowercase word, preserving spaces.

    Numbers and words in non-Latin scripts get an empty code.
    """
    return arrow_udf(_metaphone_batches, StringType())(empty_if_null(words))


def soundex(words: Column | str) -> Column:
    """Like :func:`metaphone`, but apply American Soundex to the letters a-z of each word."""
    ascii_words = split(regexp_replace(empty_if_null(words), "[^a-z ]", ""), " ")
    return array_join(transform(ascii_words, lambda word: F.soundex(word)), " ")
