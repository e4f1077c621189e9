"""Tests for feature, scoring and matching queries against brute-force references."""

import pytest

from samefirm.columns import FEATURES
from samefirm.queries import matching
from tests.brute_force.linkage import (
    components,
    duplicate_groups,
    greedy_crosswalk,
    grouped,
    join_ids,
)
from tests.compare import assert_rows


@pytest.fixture(scope="module")
def matches(labelled):
    return labelled.matches(labelled.usable, 0.5)


def sort_by_score_desc(scores):
    return sorted(scores, key=lambda pair: (-round(scores[pair], 9), pair))


def test_build_pairs(run, labelled):
    def get_fields(record):
        return (
            (record.name_core, record.addr_norm, record.country_norm)
            if record
            else (None, None, None)
        )

    valid_pairs = set(labelled.usable)
    expected = [
        (
            a,
            b,
            *get_fields(labelled.anchors.get(a)),
            *get_fields(labelled.pool.get(b)),
            (a, b) in valid_pairs,
        )
        for a, ids in labelled.proposed.items()
        for b in ids
    ]
    assert_rows(run(matching.build_pairs), expected)


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (matching.pair_jaro_winkler, ["name_jw", "addr_jw"]),
        (matching.pair_token_jaccard, ["name_token_jaccard", "addr_token_jaccard"]),
        (matching.pair_key_agreement, FEATURES[4:8]),
        (matching.pair_features, FEATURES),
    ],
)
def test_features(run, labelled, query, features):
    expected = [
        (*pair, *map(labelled.features(pair).get, features)) for pair in labelled.usable
    ]
    assert_rows(run(query), expected)


def test_pair_tfidf_cosine(run, labelled):
    expected = [
        (a, b, b[:2], labelled.features((a, b))["tfidf_cosine"])
        for a, b in labelled.usable
    ]
    assert_rows(run(matching.pair_tfidf_cosine), expected)


def test_score_rules(run, labelled):
    assert_rows(
        run(matching.score_rules), [(*p, labelled.score(p)) for p in labelled.usable]
    )


def test_threshold_matches(run, matches):
    expected = [(*pair, score) for pair, score in matches.items()]
    assert_rows(run(matching.threshold_matches), expected)


def test_cap_matches(run, matches):
    expected = [
        (*pair, rank, matches[pair])
        for pairs in grouped(sort_by_score_desc(matches), lambda pair: pair[0]).values()
        for rank, pair in enumerate(pairs[:3], 1)
    ]
    assert_rows(run(matching.cap_matches), expected)


def test_best_anchor_per_record(run, matches):
    expected = [
        (
            pool_id,
            best[0],
            matches[best],
            1 + len(others),
            matches[others[0]] if others else None,
        )
        for pool_id, (best, *others) in grouped(
            sort_by_score_desc(matches), lambda pair: pair[1]
        ).items()
    ]
    assert_rows(run(matching.best_anchor_per_record), expected)


def test_one_to_one_matches(run, matches):
    assert_rows(run(matching.one_to_one_matches), greedy_crosswalk(matches))


def test_entity_clusters(run, labelled, matches):
    expected = [
        (
            key,
            min(members),
            len(members),
            sum(member in labelled.anchors for member in members),
        )
        for key, members in components(labelled.records, matches).items()
    ]
    assert_rows(run(matching.entity_clusters), expected)


def test_pool_duplicate_groups(run, labelled):
    expected = [
        (key, min(ids), len(ids))
        for key, ids in duplicate_groups(labelled.pool).items()
    ]
    assert_rows(run(matching.pool_duplicate_groups), expected)


@pytest.mark.parametrize("query", [matching.candidate_lists, matching.write_candidates])
def test_candidate_lists(run, labelled, query):
    expected = [
        (key, join_ids(ids))
        for key, ids in labelled.per_anchor(labelled.usable).items()
    ]
    assert_rows(run(query), expected)


@pytest.mark.parametrize("query", [matching.match_lists, matching.write_matches])
def test_match_lists(run, labelled, matches, query):
    expected = [
        (key, join_ids(ids)) for key, ids in labelled.per_anchor(matches).items()
    ]
    assert_rows(run(query), expected)
