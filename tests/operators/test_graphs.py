"""Tests for clustering and one-to-one assignment on pathological graphs."""

import random
from itertools import product

import pytest

from samefirm.operators.assignment import assign_one_to_one
from samefirm.operators.clusters import connected_components
from tests.brute_force.linkage import components, greedy_crosswalk, grouped
from tests.compare import assert_rows, collect_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(f"chain{n:04}", f"chain{n + 1:04}") for n in range(1500)]
    edges += [("star", f"ray{n}") for n in range(500)] + [("loop", "loop")]
    edges += [(f"n{rng.randrange(600)}", f"n{rng.randrange(600)}") for _ in range(400)]
    rows = collect_rows(connected_components(spark.createDataFrame(edges)))

    actual = [
        sorted(node for node, _ in group)
        for group in grouped(rows, lambda r: r[1]).values()
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        sorted(ids) for node, ids in expected.items() if node == min(ids)
    )


@pytest.mark.parametrize("pairs_per_sweep", [100, 300, 500_000])
def test_assignment_on_descending_chain_tied_scores_and_random_pairs(
    spark, pairs_per_sweep
):
    rng = random.Random(4)
    scores = {
        (f"S1-c{n // 2}", f"S2-c{(n + 1) // 2}"): 1 - n / 1000 for n in range(300)
    }
    scores |= {
        (f"S1-t{a}", f"S3-t{b}"): 0.8 + 1e-13 * b
        for a, b in product(range(15), repeat=2)
    }
    for _ in range(500):
        pair = f"S1-{rng.randrange(80)}", f"S{rng.choice('23')}-{rng.randrange(80)}"
        scores[pair] = rng.randrange(5, 10) / 10
    matches = spark.createDataFrame(
        [(a, b, "peru", b[:2], score) for (a, b), score in scores.items()],
        [
            "source1_entity_id",
            "candidate_entity_id",
            "country_norm",
            "source",
            "match_score",
        ],
    )
    assert_rows(assign_one_to_one(matches, pairs_per_sweep), greedy_crosswalk(scores))
