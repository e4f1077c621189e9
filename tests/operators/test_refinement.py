"""Check peer-based neighbour refinement against a pure-Python reference implementation."""

import math
import zlib
from collections import Counter

import pytest

from samefirm.columns import GROUP, PAIR
from samefirm.operators.neighbours import NEIGHBOUR_SCHEMA
from samefirm.operators.refinement import propose_peer_candidates, refine_neighbours
from samefirm.operators.word_search import WordSearch
from samefirm.workspace import materialize
from tests.brute_force.linkage import grouped
from tests.compare import assert_rows, collect_rows

SIMILARITY_THRESHOLD = 0.3


@pytest.fixture(scope="module")
def exact(labelled):
    return {
        pair: rank_and_cosine[-1]
        for pair, rank_and_cosine in labelled.neighbours().items()
    }


@pytest.fixture(scope="module")
def thinned(exact):
    """Return the exact neighbours with about a third dropped by hash."""
    return {
        pair: cosine
        for pair, cosine in exact.items()
        if zlib.crc32(repr(pair).encode()) % 3
    }


@pytest.fixture(scope="module")
def found(spark, labelled, thinned):
    rows = [
        (a, b, labelled.pool[b].country_norm, b[:2], float(c))
        for (a, b), c in thinned.items()
    ]
    return materialize(spark.createDataFrame(rows, NEIGHBOUR_SCHEMA), "found")


def expected_candidates(neighbours, n_peers):
    edges = {
        pair: cosine
        for pair, cosine in neighbours.items()
        if round(cosine, 9) >= SIMILARITY_THRESHOLD
    }
    peer_weights = Counter()
    edges_by_anchor = grouped(edges, lambda pair: pair[0])
    for record_edges in grouped(edges, lambda pair: pair[1]).values():
        record_edges.sort(key=lambda pair: (-round(edges[pair], 9), pair))
        for edge in record_edges:
            for peer_edge in set(record_edges[: n_peers + 1]) - {edge}:
                peer_weights[edge[0], peer_edge[0]] += round(
                    1e6 * edges[edge] * edges[peer_edge]
                )
    return {
        (anchor, record)
        for peer_pairs in grouped(peer_weights, lambda peers: peers[0]).values()
        for anchor, peer in sorted(
            peer_pairs, key=lambda peers: (-peer_weights[peers], peers)
        )[:n_peers]
        for _, record in edges_by_anchor[peer]
    } - neighbours.keys()


def test_refined_neighbours_match_brute_force(
    dataset, labelled, exact, thinned, found, no_broadcast
):
    candidates = expected_candidates(thinned, 2)
    assert candidates & exact.keys() and candidates - exact.keys()
    cosines = thinned | {
        pair: labelled.features(pair)["tfidf_cosine"] for pair in candidates
    }
    ranked = sorted(cosines, key=lambda pair: (-round(cosines[pair], 9), pair))
    expected = [
        (*pair, rank, float(cosines[pair]))
        for group_pairs in grouped(ranked, lambda pair: (pair[0], pair[1][:2])).values()
        for rank, pair in enumerate(group_pairs[:10], 1)
    ]
    refined = refine_neighbours(
        found, dataset.corpus, close=SIMILARITY_THRESHOLD, n_peers=2
    )
    assert_rows(refined.select(*PAIR, "neighbour_rank", "cosine"), expected)


def test_hub_record_adds_bounded_candidates_per_anchor(spark, no_broadcast):
    candidate_id_expr = "explode(array('S2-hub', 'S2-' || id))"
    df = spark.range(20_000).selectExpr(
        "'S1-' || id", candidate_id_expr, "'peru'", "'S2'", "0.9D"
    )
    candidates = propose_peer_candidates(
        materialize(df.toDF(*PAIR, *GROUP, "cosine"), "found"), n_peers=3
    )
    counts_by_anchor = Counter(anchor for anchor, *_ in collect_rows(candidates))
    assert Counter(counts_by_anchor.values()) == {3: 20_000}


def test_refined_search_is_empty_when_top_k_is_zero(dataset):
    assert WordSearch(refinements=1).neighbours(dataset.corpus, 0).isEmpty()
