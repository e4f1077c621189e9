"""Test that batch Metaphone is vectorized and encodes each word independently."""

import cProfile
import pstats
from itertools import product

import pyarrow as pa

from samefirm.functions.phonetics import metaphone_batch
from tests.brute_force import text

WORDS = [
    "".join(letters)
    for n in range(5)
    for letters in product("aeibcdghkmnstwxyç", repeat=n)
]


def test_metaphone_matches_brute_force_on_all_short_words():
    words = [*WORDS, "^wha", "mb$", "a.h", "🌿x", "ﬁgn", "gh1", "pphq", "vzio", "xio"]
    assert metaphone_batch(pa.array(words)).to_pylist() == list(
        map(text.metaphone, words)
    )


def test_metaphone_avoids_per_word_python_calls():
    profile = cProfile.Profile()
    profile.runcall(
        metaphone_batch, pa.array([word for word in WORDS if word.isascii()])
    )
    assert pstats.Stats(profile).total_calls < len(WORDS) / 10
