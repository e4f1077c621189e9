"""Pluggable phonetic encoders and similarity measures, and their identifiers in job results."""

from collections.abc import Callable
from dataclasses import dataclass
from inspect import isfunction

from pyspark.sql import Column

from samefirm.functions.phonetics import metaphone, soundex
from samefirm.functions.similarity import edit_similarity, jaro_winkler

# Takes the names of two text columns and returns their similarity.
Measure = Callable[[str, str], Column]

PHONETIC_ENCODERS = {"metaphone": metaphone, "soundex": soundex}
# All of these return values in [0, 1].
SIMILARITIES = {"jaro_winkler": jaro_winkler, "levenshtein": edit_similarity}


@dataclass(frozen=True)
class Named:
    """A named phonetic encoder or similarity measure. Rename it whenever its behavior changes."""

    name: str
    measure: Callable[..., Column]

    def __call__(self, *columns: Column | str) -> Column:
        return self.measure(*columns)


def stable_name(measure: Callable[..., Column]) -> str | None:
    """Return a unique name that is stable across runs, or None for a lambda, partial or closure."""
    if isinstance(measure, Named):
        return measure.name
    for name, registered in (PHONETIC_ENCODERS | SIMILARITIES).items():
        if measure is registered:
            return name
    if isfunction(measure) and "<" not in measure.__qualname__:
        return f"{measure.__module__}.{measure.__qualname__}"
    return None
