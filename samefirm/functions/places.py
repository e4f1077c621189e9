"""Normalize countries and addresses, and extract postal codes and states."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, regexp_extract_all, when

from samefirm.columns import UNKNOWN_COUNTRY
from samefirm.functions import word_lists
from samefirm.functions.text import (
    expand_words,
    replace_value,
    nfkc,
    nfkc_lower,
    nfkc_upper,
    whole_word,
)


def normalize_country(cleaned: Column) -> Column:
    """Map country aliases to canonical labels. Unrecognized spellings pass through unchanged."""
    return replace_value(cleaned, {**word_lists.COUNTRY_ALIASES, "": UNKNOWN_COUNTRY})


def normalize_address(cleaned: Column) -> Column:
    """Expand the abbreviations in a cleaned address, regardless of context."""
    return expand_words(cleaned, word_lists.ADDRESS_ABBREVIATIONS)


def _extract_first_match(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def postal_code(raw_address: Column, country: Column) -> Column:
    """Extract the first number matching the country's postal code length, or null if none does."""
    address = nfkc(raw_address)

    def extract_number(min_digits: int, max_digits: int) -> Column:
        return _extract_first_match(
            address, whole_word(rf"\p{{Nd}}{{{min_digits},{max_digits}}}")
        )

    code = extract_number(*word_lists.OTHER_POSTAL_DIGITS)
    for label, length_range in word_lists.POSTAL_DIGITS.items():
        code = when(country == label, extract_number(*length_range)).otherwise(code)
    return code


def state(raw_address: Column, country: Column) -> Column:
    """The leftmost state code (United States) or state name (India); null anywhere else."""
    code = _extract_first_match(
        nfkc_upper(raw_address), whole_word("|".join(word_lists.US_STATE_CODES))
    )
    name = _extract_first_match(
        nfkc_lower(raw_address), "|".join(word_lists.INDIAN_STATES)
    )
    return when(country == "united states", code).when(country == "india", name)
