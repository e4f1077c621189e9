"""Business name normalization and name-based blocking keys."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
)

from samefirm.functions.phonetics import PhoneticEncoder, metaphone
from samefirm.functions.text import WORD_CHARACTER, expand_words
from samefirm.functions.word_lists import LEGAL_ABBREVIATIONS, LEGAL_SUFFIXES

KEY_TOKENS = 3


def canonical_name(cleaned: Column) -> Column:
    """Expand legal abbreviations anywhere in a cleaned name."""
    return expand_words(cleaned, LEGAL_ABBREVIATIONS)


def core_name(cleaned: Column) -> Column:
    """Strip trailing legal suffixes from a cleaned name.

    Each suffix is tried once, in list order. Reversing the name allows a single anchored regex of
    optional groups instead of one scan per suffix.
    """
    word_boundary = f"(?![{WORD_CHARACTER}])"
    pattern = "".join(
        f"(?:{re.escape(suffix[::-1])}{word_boundary} ?)?" for suffix in LEGAL_SUFFIXES
    )
    return reverse(regexp_replace(reverse(cleaned), f"^{pattern}", ""))


def significant_tokens(name: Column | str) -> Column:
    """Extract tokens of two or more characters from a core name, preserving their order."""
    return regexp_extract_all(name, lit("[^ ]{2,}"), 0)


def sorted_token_key(name: Column | str, n_tokens: int = KEY_TOKENS) -> Column:
    """Build an order-independent blocking key from the alphabetically first significant tokens."""
    return array_join(F.slice(sort_array(significant_tokens(name)), 1, n_tokens), " ")


def phonetic_key(
    name: Column | str, n_tokens: int = KEY_TOKENS, sounds: PhoneticEncoder = metaphone
) -> Column:
    """Build a phonetic blocking key from the first significant tokens; empty if none has a code."""
    leading_tokens = array_join(F.slice(significant_tokens(name), 1, n_tokens), " ")
    return regexp_replace(sounds(leading_tokens), "^ +$", "")
