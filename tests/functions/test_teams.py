"""Test that sharing upper bounds within anchor groups saves work without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from samefirm.functions import teams
from samefirm.functions import top_cosines as search
from samefirm.functions.ceilings import TABLE_WIDTH, CosineUpperBounds
from samefirm.functions.grams import paired_dot_products, vectorize
from samefirm.functions.top_cosines import PoolTexts, top_cosines
from tests.functions.test_ceilings import fit_vocabulary, generate_texts


@pytest.fixture
def n_ceilings(monkeypatch):
    """Record the number of upper bounds computed in each pass over a block."""
    original_add_up = CosineUpperBounds.add_up
    bound_counts = []

    def add_up_spy(self, piece_sums):
        bound_counts.append(self._bytes.size)
        original_add_up(self, piece_sums)

    monkeypatch.setattr(CosineUpperBounds, "add_up", add_up_spy)
    return bound_counts


@pytest.mark.parametrize(
    ("size", "most_open", "k"), [(2, 1, 1), (4, 1, 10), (4, 0.05, 40)]
)
@pytest.mark.parametrize(
    ("n_texts", "n_words", "longest_word"),
    [(3000, (0, 12), 9), (3000, (0, 2), 4), (300, (1, 4), 300), (200, (1, 400), 6)],
)
def test_grouped_search_matches_brute_force_exactly(
    monkeypatch, size, most_open, k, n_texts, n_words, longest_word
):
    texts = generate_texts(n_texts, n_words, longest_word)
    anchors = pa.concat_arrays([pa.array(["", "zzz", "a"]), texts[:140]])
    pool = texts[70:]
    monkeypatch.setattr(teams, "_PAYS_FROM", {size: 0})
    monkeypatch.setattr(search, "_MOST_OPEN", most_open)
    monkeypatch.setattr(search, "_BLOCK_BYTES", 60_000)
    vocabulary = fit_vocabulary(pool)
    left = vectorize(anchors, vocabulary)
    right = vectorize(pool, vocabulary)
    left_idx, right_idx = np.divmod(np.arange(len(anchors) * len(pool)), len(pool))
    all_cosines = paired_dot_products(
        left, left_idx, right, right_idx, len(vocabulary.idf)
    ).reshape(len(anchors), -1)

    anchor_idx, pool_idx, cosines = top_cosines(anchors, pool, vocabulary, k)
    assert np.array_equal(
        pool_idx, np.argsort(-all_cosines.round(9), kind="stable")[:, :k].ravel()
    )
    assert np.array_equal(cosines, all_cosines[anchor_idx, pool_idx])


def test_upper_bound_does_not_overflow_when_all_group_members_match(monkeypatch):
    monkeypatch.setattr(search, "_MOST_OPEN", 1)
    words = ["abcdef", "ghijkl", "mnopqr", "stuvwx"]
    pool = pa.array(["yz", "zy", " ".join(words)])
    anchors = vectorize(pa.array(words), fit_vocabulary(pool))
    anchor_idx, pool_idx, _ = PoolTexts(pool, fit_vocabulary(pool), 4).nearest(
        anchors, 1, 0.49
    )
    assert (anchor_idx.tolist(), pool_idx.tolist()) == ([0, 1, 2, 3], [2] * 4)


def test_large_search_computes_fewer_upper_bounds_than_pairs(monkeypatch, n_ceilings):
    monkeypatch.setattr(search, "_BLOCK_BYTES", 3_000_000)
    texts = generate_texts(50_000, (6, 14), 9)
    anchors = texts[: 8 * TABLE_WIDTH]
    pool = texts[8 * TABLE_WIDTH :]
    top_cosines(anchors, pool, fit_vocabulary(pool[:5000]), 1)
    assert sum(n_ceilings) < 0.6 * len(anchors) * len(pool)


def test_ordering_groups_texts_by_shared_word():
    texts = pa.array([f"{n} {'bakery' if n % 2 else 'logistics'}" for n in range(40)])
    assert (
        np.count_nonzero(
            np.diff(teams.order_by_shared_words(texts, fit_vocabulary(texts)) % 2)
        )
        == 1
    )
