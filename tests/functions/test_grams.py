"""Test n-gram counts, TF-IDF vectors and single-tile search against dense matrices."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefirm.functions.grams import (
    Vocabulary,
    count_ngrams,
    tokenize_texts,
    paired_dot_products,
    vectorize,
)
from samefirm.functions.top_cosines import top_cosines
from tests.brute_force import text
from tests.brute_force.linkage import cosine_matrix, fit_tfidf

texts = st.lists(st.text("ab  c🌿\x00", max_size=12), max_size=14)
hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


def to_string_array(values):
    return pa.array(values, pa.string())


def build_vocabulary(model):
    idf = np.array([idf for *_, idf in model.values()])
    return Vocabulary(to_string_array(list(model)), idf, (2, 3, 4))


def assert_nearest_neighbours(anchors, pool, k, max_ngrams=10_000):
    model = fit_tfidf(pool, max_ngrams)
    matrix = cosine_matrix(anchors, pool, model)
    expected = [
        (anchor_idx, pool_idx)
        for anchor_idx, row in enumerate(matrix)
        for pool_idx in np.argsort(-row.round(9), kind="stable")[:k]
    ]
    *indices, cosines = top_cosines(
        to_string_array(anchors), to_string_array(pool), build_vocabulary(model), k
    )
    assert list(zip(*indices)) == expected
    assert cosines == pytest.approx(matrix[tuple(indices)], abs=1e-12)


@hypothesis_settings
@given(texts, st.sampled_from([(2, 3, 4), (1,), (3, 6), (5,)]))
def test_ngram_counts_match_brute_force(batch, sizes):
    tokenized = tokenize_texts(to_string_array(batch), sizes)
    ngrams, counts = count_ngrams(tokenized)
    actual = zip(
        ngrams.row_of_item(), tokenized.grams.take(ngrams.items).to_pylist(), counts
    )
    expected = [
        (i, *item)
        for i, value in enumerate(batch)
        for item in text.grams(value, sizes).items()
    ]
    assert sorted(actual) == sorted(expected)


@hypothesis_settings
@given(texts, texts, st.integers(0, 5), st.sampled_from([3, 20, 10_000]))
def test_top_cosines_on_edge_case_texts(anchors, pool, k, max_ngrams):
    assert_nearest_neighbours(anchors, pool, k, max_ngrams)


@pytest.fixture(scope="module")
def large_tile():
    """Return anchors and a pool with duplicates, near-duplicates and sums that overflow 16 bits."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghiklmno", k=rng.randint(2, 9))) for _ in range(400)
    ]
    lengths = [*rng.choices(range(9), k=1500), *[300] * 12]
    tile = [" ".join(rng.choices(words, k=n)) for n in lengths]
    tile += ["chain store"] * 100 + [
        f"chain store {chr(0x4E00 + n)}" for n in range(200)
    ]
    tile += ["a" * 3000, "a" * 2999, "ab " * 900] * 3
    rng.shuffle(tile)
    return tile[:300], tile[300:]


@pytest.mark.parametrize("k", [1, 10, 200])
def test_top_cosines_on_large_tile(large_tile, k):
    assert_nearest_neighbours(*large_tile, k)


def test_paired_dot_products_are_independent_of_batching(large_tile):
    anchors, pool = large_tile
    model = fit_tfidf(pool)
    left, right = (
        vectorize(to_string_array(side), build_vocabulary(model)) for side in large_tile
    )
    left_idx, right_idx = (
        np.random.default_rng(0).integers([len(anchors), len(pool)], size=(5000, 2)).T
    )
    dot_products = paired_dot_products(left, left_idx, right, right_idx, len(model))
    assert dot_products == pytest.approx(
        cosine_matrix(anchors, pool, model)[left_idx, right_idx], abs=1e-12
    )
    assert np.array_equal(
        paired_dot_products(left, left_idx[::7], right, right_idx[::7], len(model)),
        dot_products[::7],
    )
