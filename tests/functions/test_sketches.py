"""Test SimHash sketches against exact cosines, and that word chains are independent of batching."""

import numpy as np
import pyarrow as pa
import pytest

from samefirm.functions.grams import Vocabulary, tokenize_texts
from samefirm.functions.sketches import (
    SKETCH_BITS,
    simhash_sketches,
    window_hamming_distances,
    word_chains,
)
from tests.brute_force.linkage import cosine_matrix, fit_tfidf


@pytest.fixture(scope="module")
def texts(labelled):
    return (
        sorted({record.match_text for record in labelled.pool.values()})[:400]
        + ["ab" * 9_000] * 2
    )


@pytest.fixture(scope="module")
def vocabulary(texts):
    model = fit_tfidf(texts)
    return Vocabulary(
        pa.array(model), np.array([idf for *_, idf in model.values()]), (2, 3, 4)
    )


def compute_sketches_and_stats(texts, vocabulary):
    texts = pa.array(texts, pa.string())
    tokenized = tokenize_texts(texts, vocabulary.sizes, vocabulary.grams)
    chains = word_chains(tokenized, vocabulary, 0.85)
    chains_per_text = [
        chains.items[start:end].tolist()
        for start, end in zip(chains.offsets, chains.offsets[1:])
    ]
    return simhash_sketches(texts, tokenized, vocabulary), chains_per_text


def test_hamming_distance_approximates_angular_distance(texts, vocabulary):
    sketches, _ = compute_sketches_and_stats(texts, vocabulary)
    cosines = cosine_matrix(texts, texts, fit_tfidf(texts)).clip(max=1)
    has_vector = cosines.diagonal() > 0
    normalized_hamming = (
        np.bitwise_count(sketches[:, None] ^ sketches).sum(axis=2) / SKETCH_BITS
    )
    errors = (normalized_hamming - np.arccos(cosines) / np.pi)[has_vector][
        :, has_vector
    ]
    assert errors.std() < 0.6 / SKETCH_BITS**0.5 and abs(errors).max() < 0.12


def test_sketches_and_chains_are_independent_of_batching(texts, vocabulary):
    sketches, chains = compute_sketches_and_stats(texts, vocabulary)
    for batch_slice in (
        slice(0, 0),
        slice(0, 1),
        slice(5, None, 7),
        slice(None, None, -3),
    ):
        batch_sketches, batch_chains = compute_sketches_and_stats(
            texts[batch_slice], vocabulary
        )
        assert (
            batch_sketches == sketches[batch_slice]
        ).all() and batch_chains == chains[batch_slice]


def test_chains_ignore_word_order_and_duplicates(texts, vocabulary):
    reversed_and_repeated = [" ".join(text.split()[::-1] * 2) for text in texts]
    assert (
        compute_sketches_and_stats(reversed_and_repeated, vocabulary)[1]
        == compute_sketches_and_stats(texts, vocabulary)[1]
    )


def test_window_hamming_distances_match_brute_force():
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.integers(256, size=(n, 16), dtype=np.uint8) for n in (900, 500)
    )
    starts = rng.integers(300, size=900)
    lengths = rng.choice([0, 1, 3, 200], 900)
    actual = {
        row: row_distances.tolist()
        for rows, distances in window_hamming_distances(
            queries, candidates, starts, lengths
        )
        for row, row_distances in zip(rows, distances)
    }
    assert actual == {
        row: np.bitwise_count(queries[row] ^ candidates[start : start + length])
        .sum(axis=1)
        .tolist()
        for row, (start, length) in enumerate(zip(starts, lengths))
        if length
    }
