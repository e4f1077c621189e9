"""Check that pair shards stay small and are cheap to plan."""

from samefirm.columns import PAIR
from samefirm.operators import features, shards
from samefirm.operators.corpus import Corpus

GROUP = "'peru' AS country_norm", "'S2' AS source"


def build_corpus_and_pairs(spark, length_expr):
    text_expr = f"repeat('x', int({length_expr})) AS match_text"
    records = spark.range(0, 1_000, 1, 2).selectExpr(
        "string(id) AS entity_id", *GROUP, text_expr
    )
    pairs = records.selectExpr(*(f"entity_id AS {column}" for column in PAIR), *GROUP)
    return Corpus(records, records), pairs


def test_planning_skips_record_join_for_typical_text_lengths(spark, monkeypatch):
    corpus, pairs = build_corpus_and_pairs(spark, "50 + id % 50")
    monkeypatch.delattr(features, "attach_records")
    assert features.plan_pair_shards(pairs, corpus, ["match_text"]).n_shards == 1


def test_size_estimate_counts_long_record_once_per_pair(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_BYTES", (1_000_000, 1_000_000))
    corpus, pairs = build_corpus_and_pairs(spark, "if(id = 7, 20000, 10)")
    pairs = pairs.selectExpr(PAIR[0], f"'7' AS {PAIR[1]}", *GROUP)
    assert features.plan_pair_shards(pairs, corpus, ["match_text"]).n_shards > 20
