"""Test that 8-bit cosine upper bounds prune most pairs without dropping a true neighbour."""

import random

import numpy as np
import pyarrow as pa
import pytest

from samefirm.functions import top_cosines as search
from samefirm.functions.ceilings import TABLE_WIDTH, CompressedTexts
from samefirm.functions.grams import (
    Vocabulary,
    count_ngrams,
    tokenize_texts,
    paired_dot_products,
    vectorize,
)
from samefirm.functions.top_cosines import PoolTexts, PoolVectors, top_cosines


def generate_texts(n_texts, word_count_range, max_word_length):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghiklmnopr", k=rng.randint(2, max_word_length)))
        for _ in range(900)
    ]
    zipf_weights = [1 / (5 + rank) for rank in range(len(words))]
    texts = (
        rng.choices(words, zipf_weights, k=rng.randint(*word_count_range))
        for _ in range(n_texts)
    )
    return pa.array(map(" ".join, texts), pa.string())


def fit_vocabulary(pool):
    tokenized = tokenize_texts(pool, (2, 3, 4))
    doc_freq = np.bincount(count_ngrams(tokenized)[0].items)
    return Vocabulary(
        tokenized.grams, np.log((1 + len(pool)) / (1 + doc_freq)) + 1, (2, 3, 4)
    )


@pytest.mark.parametrize(
    ("n_texts", "n_words", "longest_word"),
    [(3000, (0, 12), 9), (500, (1, 4), 300), (300, (1, 400), 6)],
)
def test_neighbours_match_brute_force_exactly(n_texts, n_words, longest_word):
    texts = generate_texts(n_texts, n_words, longest_word)
    anchors, pool = texts[:40], texts[20:]
    vocabulary = fit_vocabulary(pool)
    left = vectorize(anchors, vocabulary)
    right = vectorize(pool, vocabulary)
    left_idx, right_idx = np.divmod(np.arange(len(anchors) * len(pool)), len(pool))
    all_cosines = paired_dot_products(
        left, left_idx, right, right_idx, len(vocabulary.idf)
    ).reshape(len(anchors), -1)

    anchor_idx, pool_idx, cosines = top_cosines(anchors, pool, vocabulary, 10)
    assert np.array_equal(
        pool_idx, np.argsort(-all_cosines.round(9), kind="stable")[:, :10].ravel()
    )
    assert np.array_equal(cosines, all_cosines[anchor_idx, pool_idx])


def test_most_pairs_are_pruned_before_estimation(monkeypatch):
    texts = generate_texts(10_000, (6, 14), 9)
    original_estimate = PoolTexts._estimate
    pair_counts = []

    def estimate_spy(self, table, anchor_idx, text_idx):
        pair_counts.append(len(text_idx))
        return original_estimate(self, table, anchor_idx, text_idx)

    monkeypatch.setattr(PoolTexts, "_estimate", estimate_spy)
    top_cosines(texts[:100], texts[100:], fit_vocabulary(texts[100:]), 10)
    assert 0 < sum(pair_counts) < 0.02 * 100 * len(texts)


@pytest.mark.parametrize("largest", [100, 20_000])
def test_compression_preserves_window_sums_with_fewer_terms(largest):
    tokenized = tokenize_texts(generate_texts(3000, (1, 12), 9), (2, 3, 4))
    windows = tokenized.text_tokens.spelled_out(tokenized.token_windows)
    n_windows = len(tokenized.window_grams)
    table = np.random.default_rng(0).integers(
        largest // 2, largest, (n_windows, TABLE_WIDTH)
    )
    compressed = CompressedTexts(
        tokenized.text_tokens, tokenized.token_windows, np.full(n_windows, largest)
    )

    def sum_per_text(table, texts):
        return np.add.reduceat(table[texts.items], texts.offsets[:-1], dtype=int)

    assert np.array_equal(
        sum_per_text(compressed.add_up(table), compressed.texts),
        sum_per_text(table, windows),
    )
    assert len(compressed.texts.items) < 0.6 * len(windows.items)


@pytest.mark.parametrize("k", [1, 10, 150])
def test_neighbours_are_independent_of_block_size(monkeypatch, k):
    texts = generate_texts(1500, (0, 3), 5)
    anchors = pa.concat_arrays([texts[:70], pa.array(["", "zzz"])])
    pool = texts[20:]
    expected = top_cosines(anchors, pool, fit_vocabulary(pool), k)
    monkeypatch.setattr(search, "_BLOCK_BYTES", 4000)
    monkeypatch.setattr(search, "_CHARACTERS_AT_ONCE", 300)
    assert all(
        map(
            np.array_equal,
            top_cosines(anchors, pool, fit_vocabulary(pool), k),
            expected,
        )
    )


def test_later_blocks_need_few_exact_cosines(monkeypatch):
    texts = generate_texts(10_000, (6, 14), 9)
    original_cosines = PoolVectors.cosines
    pair_counts = []

    def cosines_spy(self, anchors, anchor_idx, text_idx):
        pair_counts.append(len(text_idx))
        return original_cosines(self, anchors, anchor_idx, text_idx)

    monkeypatch.setattr(PoolVectors, "cosines", cosines_spy)
    monkeypatch.setattr(search, "_BLOCK_BYTES", 150_000)
    top_cosines(
        texts[:TABLE_WIDTH],
        texts[TABLE_WIDTH:],
        fit_vocabulary(texts[TABLE_WIDTH:]),
        10,
    )
    assert len(pair_counts) > 5 and pair_counts[-1] < pair_counts[0] / 3
