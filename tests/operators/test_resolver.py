"""Tests for resolver configuration and query plans."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from samefirm.columns import COUNTRY, ID, MATCH_LIST, PAIR, SCORE
from samefirm.functions.scores import RULE_WEIGHTS
from samefirm.functions.similarity import token_jaccard
from samefirm.operators.blocking import block_on, find_candidates
from samefirm.operators.features import compare_pairs
from samefirm.operators.pairs import build_list_chunks, collect_lists_per_anchor
from samefirm.operators.resolver import Resolver
from samefirm.operators.scoring import select_matches
from samefirm.operators.skew import find_hot_keys
from tests.brute_force.linkage import grouped, join_ids, rule_score
from tests.compare import assert_rows, collect_rows


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_custom_weights_threshold_max_matches_and_top_k(dataset, labelled):
    custom_weights = {"addr_jw": 6.0, "tfidf_cosine": 3.0, "bias": -6.0}
    weights = dict.fromkeys(labelled.features(labelled.usable[0])) | custom_weights
    scores = labelled.matches(labelled.candidates(2), 0.7, weights)
    ranked = sorted(scores, key=lambda pair: (-round(scores[pair], 9), pair))
    expected = [
        (*p, scores[p])
        for anchor_pairs in grouped(ranked, lambda p: p[0]).values()
        for p in anchor_pairs[:2]
    ]
    resolver = Resolver(top_k=2, threshold=0.7, max_matches=2, weights=custom_weights)
    assert_rows(resolver.resolve(dataset.corpus).matches.select(*PAIR, SCORE), expected)


@pytest.mark.parametrize("changed", [{}, {"name_jw": -3.0, "bias": -2.0}])
def test_skips_scoring_only_when_upper_bound_is_below_threshold(
    dataset, labelled, changed
):
    weights = RULE_WEIGHTS | changed
    expected = []
    for pair in labelled.usable:
        extremes = (dict(name_jw=a, addr_jw=b) for a in (0, 1) for b in (0, 1))
        upper_bound = max(
            rule_score(labelled.features(pair) | overrides, weights)
            for overrides in extremes
        )
        expected.append(
            (*pair, labelled.score(pair, weights) if upper_bound >= 0.55 else None)
        )
    assert {score is None for *_, score in expected} == {False, True}
    resolution = Resolver(weights=weights).resolve(dataset.corpus, dataset.pairs)
    assert_rows(resolution.candidates.select(*PAIR, SCORE), expected)
    assert_rows(
        resolution.matches.select(*PAIR),
        labelled.matches(labelled.usable, 0.55, weights),
    )


def test_similarity_with_unknown_range_is_applied_to_every_pair(dataset, labelled):
    resolver = Resolver(similarity=lambda left, right: lit(100.0))
    matches = resolver.resolve(dataset.corpus, dataset.pairs).matches
    assert_rows(matches.select(*PAIR), labelled.usable)


def test_disabling_broadcast_does_not_change_matches(dataset, labelled, no_broadcast):
    matches = Resolver().resolve(dataset.corpus).matches
    assert_rows(
        matches.select(*PAIR, SCORE), [(*p, s) for p, s in labelled.resolved.items()]
    )


def test_supports_custom_similarity_function(dataset, labelled):
    compared = compare_pairs(
        dataset.pairs, dataset.corpus, ["name_jw"], {"name_jw": token_jaccard}
    )
    expected = [
        (*pair, labelled.features(pair)["name_token_jaccard"])
        for pair in labelled.usable
    ]
    assert_rows(compared.select(*PAIR, "name_jw"), expected)


def test_uses_only_blocking_keys_when_top_k_is_zero(dataset, labelled):
    assert_rows(
        Resolver(top_k=0).block(dataset.corpus).select(*PAIR), labelled.key_pairs()
    )


def test_filters_out_countries_without_anchors_before_normalization(dataset, labelled):
    anchors = dataset.sources.source1.where("country = 'India'")
    corpus = Resolver().prepare(dataset.sources._replace(source1=anchors))
    india_ids = [
        (entity_id,)
        for entity_id, record in labelled.pool.items()
        if record.country_norm == "india"
    ]
    assert india_ids
    assert_rows(corpus.pool.select("entity_id"), india_ids)


def test_hot_anchor_ids_are_sorted_across_partitions_into_one_list(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids = {
        "chain": [f"S2-{n}{suffix}" for n in range(2_000) for suffix in ("", "+")],
        "shop": ["b", "a"],
    }
    pairs = spark.createDataFrame(
        [(key, match_id) for key in ids for match_id in ids[key]], PAIR
    )
    chunks = build_list_chunks(pairs, find_hot_keys(pairs, PAIR[:1], above=100))
    partition_ids, sizes = zip(
        *collect_rows(chunks.where("n_ids > 1").select(spark_partition_id(), "n_ids"))
    )
    assert len(set(partition_ids)) > 3 and max(sizes) < 1_000

    anchors = spark.createDataFrame(
        [(key, "peru") for key in (*ids, "alone")], [ID, COUNTRY]
    )
    match_lists = collect_lists_per_anchor(
        anchors, {MATCH_LIST: pairs}, ids_per_task=100
    )
    expected = [
        (key, "peru", join_ids(match_ids), len(match_ids))
        for key, match_ids in (ids | {"alone": []}).items()
    ]
    assert_rows(match_lists, expected)


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 55}, {"top_k": -1}, {"max_matches": -1}, {"weights": {"name": 1}}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Resolver(**settings)


def test_plans_avoid_cross_joins_row_udfs_and_single_partitions(
    dataset, no_broadcast, capsys
):
    for df in (
        dataset.normalized("S2"),
        find_candidates(dataset.corpus),
        dataset.scored(),
    ):
        plan = capture_plan(df, capsys)
        for node in (
            "CartesianProduct",
            "NestedLoopJoin",
            "BatchEvalPython",
            "SinglePartition",
        ):
            assert node not in plan


def test_unused_columns_are_pruned(dataset, capsys):
    assert "metaphone" not in capture_plan(
        dataset.normalized("S2").select("sorted_key"), capsys
    )
    plan = capture_plan(block_on(dataset.corpus, "sorted_key"), capsys)
    assert "match_text" not in plan
    assert set(dataset.corpus.anchors.inputFiles()).isdisjoint(
        dataset.corpus.pool.inputFiles()
    )


def test_select_matches_computes_features_once(dataset, capsys):
    assert (
        capture_plan(select_matches(dataset.scored()), capsys).count(
            ") ArrowEvalPython"
        )
        == 1
    )
