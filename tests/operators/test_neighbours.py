"""Tests for n-gram models and neighbour search under different partitioning settings."""

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from samefirm.columns import PAIR
from samefirm.operators import neighbours, shards, tfidf
from samefirm.operators.corpus import Corpus
from samefirm.operators.features import plan_pair_shards
from samefirm.operators.neighbours import find_nearest_neighbours
from samefirm.operators.pairs import attach_records
from tests.brute_force.linkage import fit_tfidf, grouped
from tests.compare import assert_rows

COLUMNS = ["source1_entity_id", "candidate_entity_id", "neighbour_rank", "cosine"]


def expected_rows(labelled, top_k):
    return [
        (*pair, *rank_and_cosine)
        for pair, rank_and_cosine in labelled.neighbours(top_k).items()
    ]


def test_vocabulary_is_limited_to_most_frequent_ngrams(dataset, labelled):
    groups = grouped(
        labelled.pool.values(), lambda record: (record.country_norm, record.source)
    )
    expected = [
        (*group, ngram, *stats)
        for group, records in groups.items()
        for ngram, stats in fit_tfidf(
            [record.match_text for record in records], 40, (1, 3)
        ).items()
    ]
    model = tfidf.TfidfModel.fit(dataset.corpus.pool, gram_sizes=(3, 1), max_grams=40)
    assert_rows(model.vocabulary(), expected)


def test_small_tiles_do_not_change_neighbours(dataset, labelled):
    actual = find_nearest_neighbours(dataset.corpus, 4, tile_side_bytes=(1500, 1500))
    assert_rows(actual.select(*COLUMNS), expected_rows(labelled, 4))


def test_shard_plan_over_broadcast_limit_does_not_change_neighbours(
    dataset, labelled, no_broadcast, monkeypatch
):
    monkeypatch.setattr(shards, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(shards, "_COPIES_PER_TASK", 3)
    actual = find_nearest_neighbours(dataset.corpus, tile_side_bytes=(5000, 5000))
    assert_rows(actual.select(*COLUMNS), expected_rows(labelled, 10))


def test_ngram_counts_are_partially_aggregated_before_shuffle(dataset):
    counts = tfidf._compute_partial_counts(dataset.corpus.pool, tfidf.NGRAM_SIZES)
    plan = (
        tfidf._select_top_ngrams(counts, 2, 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    first_shuffle, child_plan = plan[plan.rindex("Exchange") :].split("\n", 1)
    assert "hashpartitioning(gram" in first_shuffle and "partial_sum" in child_plan


def test_shard_count_can_exceed_max_array_size(spark, monkeypatch):
    monkeypatch.setattr(shards, "_MOST_TASKS", 4)
    monkeypatch.setattr(shards, "_COPIES_PER_TASK", 50_000)
    group = spark.range(1).selectExpr("'peru' AS country_norm", "'S2' AS source")
    plan = shards.ShardPlan.of(group.selectExpr("*", "3000000000 AS n_shards"))
    assert len(set(plan.copy_to_shards(group).take(60_000))) == 60_000


def test_pair_shards_are_sized_by_text_length(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", (1_000_000, 1_000_000))
    group = "'peru' AS country_norm", "'S2' AS source"
    records = spark.range(2_000).selectExpr(
        "string(id) AS entity_id", *group, "repeat('long road ', 300) AS addr_norm"
    )
    pairs = records.selectExpr(*(f"entity_id AS {column}" for column in PAIR), *group)
    corpus = Corpus(records, records)
    enriched_pairs = attach_records(pairs, corpus, ["addr_norm"])
    sharded_pairs = plan_pair_shards(pairs, corpus, ["addr_norm"]).deal_out(
        enriched_pairs, PAIR
    )
    per_shard = sharded_pairs.groupBy("shard").agg(
        expr("sum(length(s1_addr_norm || cand_addr_norm))")
    )
    sizes = [size for _, size in per_shard.collect()]
    assert sum(sizes) == 2_000 * 6_000 and 700_000 < max(sizes) < 1_200_000


def test_costliest_shards_are_scheduled_first_in_separate_tasks(spark):
    groups = spark.range(4).selectExpr(
        "string(id) AS country_norm", "'S2' AS source", "id AS work"
    )
    plan = shards.ShardPlan.of(groups.selectExpr("*", "2L AS n_shards"), work="work")
    assignments = plan.grouped(plan.copy_to_shards(groups)).agg(
        F.max("work").alias("work")
    )
    assert_rows(
        assignments.where("work > 1").select("work", "task"),
        [(3, 0), (3, 1), (2, 2), (2, 3)],
    )


def test_pool_blocks_are_merged_only_when_tile_count_is_high(spark):
    def count_pool_blocks(n_anchors):
        records = spark.range(-60, n_anchors).selectExpr(
            "'peru' AS country_norm",
            "'S2' AS source",
            "'' AS match_text",
            "id >= 0 AS is_anchor",
        )
        return neighbours._plan_tiles(records, (1000, 1000)).table.first().pool_blocks

    assert (count_pool_blocks(1), count_pool_blocks(100_000)) == (2, 1)
