"""Check that splits have exact sizes and depend only on entity ids."""

import pytest

from samefirm.operators.splits import grouped_split, holdout_split
from tests.brute_force.linkage import sample_by_hash
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("n", "share", "size"),
    [(1, 0.2, 1), (3, 0.2, 1), (11, 0.2, 2), (100, 0.29, 29), (50_000, 0.3, 15_000)],
)
def test_holdout_size_rounds_down_with_minimum_of_one(spark, n, share, size):
    anchors = spark.range(n).selectExpr("'S1-' || id AS entity_id").repartition(5)
    held_out = (
        holdout_split(anchors, share, seed=7).where("is_holdout").select("entity_id")
    )
    assert_rows(
        held_out, zip(sample_by_hash([f"S1-{i}" for i in range(n)], size, seed=7))
    )


def test_grouped_split_rounds_up_and_assigns_each_anchor_to_one_split(spark):
    pairs = spark.range(500).selectExpr("'S1-' || least(id, 10) AS source1_entity_id")
    ids = [f"S1-{n}" for n in range(11)]
    held_out = sample_by_hash(ids, 3)
    expected = [
        (anchor_id, "validation" if anchor_id in held_out else "train")
        for anchor_id in ids
    ]
    assert_rows(grouped_split(pairs).distinct(), expected)


def test_duplicate_rows_do_not_change_holdout(spark):
    anchors = spark.range(500).selectExpr("'S1-' || least(id, 10) AS entity_id")
    held_out = holdout_split(anchors).where("is_holdout").select("entity_id").distinct()
    assert_rows(held_out, zip(sample_by_hash([f"S1-{n}" for n in range(11)], 2)))


def test_rejects_out_of_range_holdout_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        holdout_split(spark.range(1).selectExpr("'S1-1' AS entity_id"), 20)
