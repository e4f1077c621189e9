"""Check that salted joins and rankings match unsalted results and distribute hot keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from samefirm.operators.skew import (
    fits_broadcast,
    join_many_to_many,
    join_many_to_one,
    top_n_per_group,
)
from tests.compare import assert_rows, collect_rows


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    return spark.range(2000).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 50, 7)) AS key"
    )


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_many_to_one(spark, hot_rows, no_broadcast, set_conf, how):
    set_conf("spark.sql.adaptive.enabled", "false")
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS value")
    salted = join_many_to_one(hot_rows, lookup_df, ["key"], how, rows_per_salt=20)
    assert_rows(salted, collect_rows(hot_rows.join(lookup_df, "key", how)))
    assert (
        largest_task_share(salted)
        < 0.3
        < largest_task_share(hot_rows.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("hot_side_first", [True, False])
def test_join_many_to_many(spark, hot_rows, no_broadcast, set_conf, hot_side_first):
    set_conf("spark.sql.adaptive.enabled", "false")
    small_df = spark.range(90).selectExpr("id AS other", "id % 30 AS key")
    left, right = (hot_rows, small_df) if hot_side_first else (small_df, hot_rows)
    salted = join_many_to_many(left, right, ["key"], rows_per_salt=50)
    assert_rows(salted, collect_rows(left.join(right, "key")))
    assert largest_task_share(salted) < 0.3


def test_only_small_tables_are_broadcastable(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**12))


@pytest.mark.parametrize("n", [3, 1200])
def test_top_n_per_group(spark, n):
    df = spark.range(5000).selectExpr("id", "id % 2 AS key")
    expected = [(value, value % 2, value // 2 + 1) for value in range(2 * n)]
    assert_rows(top_n_per_group(df, ["key"], ["id"], n, "rank"), expected)


def test_salting_distributes_duplicate_rows(spark, no_broadcast, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(100_000, numPartitions=50).selectExpr(
        "if(id % 10 = 0, id, 1) AS key"
    )
    joined = join_many_to_one(
        skewed_df, spark.range(100_000).toDF("key"), ["key"], rows_per_salt=1_000
    )
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 20_000
