"""Test that the peak memory of ``paired_cosines`` does not scale with the number of pairs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from samefirm.functions.grams import Vocabulary, tokenize_texts, paired_cosines


def test_peak_memory_does_not_scale_with_pair_count():
    texts = pa.array(
        [f"made up bakery {n} on a long and winding road" for n in range(60_000)]
    )
    ngrams = tokenize_texts(texts[:500], (2, 3, 4)).grams
    vocabulary = Vocabulary(ngrams, np.linspace(1, 5, len(ngrams)), (2, 3, 4))

    def run_with_memory_tracing(n_pairs):
        tracemalloc.start()
        try:
            cosines = paired_cosines(
                texts[:n_pairs], texts[30_000:][:n_pairs], vocabulary
            )
            return cosines, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (small_cosines, small_peak), (large_cosines, large_peak) = map(
        run_with_memory_tracing, (6_000, 30_000)
    )
    assert (
        np.array_equal(small_cosines, large_cosines[:6_000]) and large_cosines.min() > 0
    )
    assert large_peak < 1.5 * small_peak
