"""Unicode normalization, cleaning and whole-word replacement for text columns."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    contains,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)
from pyspark.sql.types import StringType

from samefirm.functions.literals import literal

# Java regex character classes, without the enclosing brackets.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
PUNCTUATION = r""".,;:'"/\\()\[\]{}\-"""
# Java lookbehind only steps by code point if the pattern contains a character above U+FFFF,
# so one such letter is included even though \p{L} already covers it.
WORD_CHARACTER = "\\p{L}\\p{N}_\U00010400"


def whole_word(pattern: str) -> str:
    """Build a regex that matches ``pattern`` with no adjacent letter, number or underscore.

    The first, ASCII-only lookbehind is a fast path that rejects most positions at half the cost.
    """
    return rf"(?<!\w)(?<![{WORD_CHARACTER}])(?:{pattern})(?![{WORD_CHARACTER}])"


def empty_if_null(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with nulls."""
    return nullif(text, lit(""))


def map_distinct(texts: pa.Array, func: Callable[[str], str]) -> pa.Array:
    """Apply ``func`` once per distinct value in an Arrow batch, preserving nulls."""
    encoded = texts.dictionary_encode()
    converted = [
        func(value) for value in encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    return pa.array(converted, pa.string()).take(encoded.indices)


def _nfkc_non_ascii(text: Column, case_func: Callable[[str], str]) -> Column:
    """Apply NFKC in a UDF, as Spark lacks it. ASCII values yield null and never leave the JVM."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return map_distinct(
            texts, lambda value: case_func(unicodedata.normalize("NFKC", value))
        )

    non_ascii = when(octet_length(text) > length(text), make_valid_utf8(text))
    return arrow_udf(normalize_batch, StringType())(non_ascii)


def nfkc(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFKC, replacing nulls with empty strings."""
    return coalesce(_nfkc_non_ascii(text, str), text, lit(""))


def nfkc_lower(text: Column) -> Column:
    """Apply :func:`nfkc`, then lowercase using full Unicode rules, regardless of JVM locale."""
    return coalesce(_nfkc_non_ascii(text, str.lower), lower(text), lit(""))


def nfkc_upper(text: Column) -> Column:
    """Apply :func:`nfkc`, then uppercase using full Unicode rules, regardless of JVM locale."""
    return coalesce(_nfkc_non_ascii(text, str.upper), upper(text), lit(""))


def collapse_separators(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Replace each run of ``separators`` with a single space and trim both ends."""
    return trim(regexp_replace(text, f"[{separators}]+", " "))


def clean(text: Column) -> Column:
    """Normalize Unicode form, case, punctuation and whitespace, and expand ``&`` to ``and``."""
    expanded = replace(nfkc_lower(text), lit("&"), lit(" and "))
    return collapse_separators(expanded, PUNCTUATION + WHITE_SPACE)


def tokens(cleaned: Column | str) -> Column:
    """Split cleaned text on spaces. An empty string yields an empty array."""
    return array_remove(split(cleaned, " "), "")


def replace_value(text: Column, replacements: Mapping[str, str]) -> Column:
    """Look up the entire value in ``replacements``, leaving it unchanged if there is no match."""
    lookup = literal(dict(replacements), "map<string, string>")
    return coalesce(try_element_at(lookup, text), text)


def expand_words(cleaned: Column, expansions: Mapping[str, str]) -> Column:
    """Replace whole words or phrases in cleaned text with their expansions, in a single pass.

    Cleaned text contains no tabs, so tabs can safely delimit the words to look up.
    """
    pattern = "|".join(
        re.escape(word) for word in sorted(expansions, key=len, reverse=True)
    )
    parts = split(regexp_replace(cleaned, whole_word(pattern), "\t$0\t"), "\t")
    return array_join(
        transform(parts, lambda part: replace_value(part, expansions)), ""
    )


def apply_rules(text: Column, rules: Iterable[tuple[str, str | None]]) -> Column:
    """Apply literal ``(term, replacement)`` rules in order, each to the previous rule's output.

    Terms match whole words or phrases only, and a ``None`` replacement deletes the term. The
    rules are embedded as an array literal, so plan depth does not grow with the number of rules.
    """
    regex_rules = [
        {
            "term": term,
            "pattern": whole_word(re.escape(term)),
            "replacement": re.sub(r"[\\$]", r"\\\g<0>", replacement or ""),
        }
        for term, replacement in rules
        if term
    ]

    def apply_rule(acc: Column, rule: Column) -> Column:
        rewritten = regexp_replace(acc, rule["pattern"], rule["replacement"])
        return when(contains(acc, rule["term"]), rewritten).otherwise(acc)

    schema = "array<struct<term: string, pattern: string, replacement: string>>"
    return aggregate(literal(regex_rules, schema), text, apply_rule)
