"""Skew-resistant joins and rankings for data where one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from samefirm.workspace import checkpoint

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 100_000
# A key that produces more joined rows than this is salted across several tasks.
ROWS_PER_SALT = 200_000
MAX_SALTS = 65_536
# Expected number of sampled rows per salt bucket when detecting hot keys.
_SAMPLES_PER_SALT = 200

# Minimum input bytes to justify a task, and input bytes per core at which Spark uses all cores.
_SMALL_TASK_BYTES = (1 << 17, 1 << 20)

# Spark pushes a rank filter below the shuffle only up to this limit.
_RANK_PUSHDOWN_LIMIT = 1_000
_RANKING_SALTS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job.

    It is accurate for a materialized table and tends to overestimate after a join or aggregation.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if its row count is small enough."""
    df = checkpoint(df)
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input by ``keys`` to parallelize expensive per-row work.

    Spark sizes partitions by bytes alone and would otherwise use only one or two tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    min_bytes, max_bytes_per_core = _SMALL_TASK_BYTES
    if min_bytes <= size < cores * max_bytes_per_core:
        return df.repartition(min(cores, 1 + size // min_bytes), *keys)
    return df


def explode_grid_row(spread: Column, n_rows: Column, n_columns: Column) -> Column:
    """Select a grid row by the hash ``spread`` and explode it into its cell indices."""
    first_cell = pmod(spread, n_rows) * n_columns
    return explode(sequence(first_cell, first_cell + n_columns - 1))


def explode_grid_column(spread: Column, n_rows: Column, n_columns: Column) -> Column:
    """Like :func:`explode_grid_row`, for a column. Any row and column share exactly one cell."""
    return explode(sequence(pmod(spread, n_columns), n_rows * n_columns - 1, n_columns))


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``left`` if small or else salting hot keys.

    Adaptive query execution sees only a join's input size, not its output size, so it would leave
    a key with high fan-out in one task. Both inputs are read twice and should be materialized.
    """
    if fits_broadcast(left):
        return broadcast(left).join(right, list(on))
    keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    key_counts = keys.groupBy(*on).agg(
        expr("count_if(is_left) AS n_left"), expr("count_if(NOT is_left) AS n_right")
    )
    return _salted_join(left, right, list(on), "inner", key_counts, rows_per_salt)


def join_many_to_one(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    count_on: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti join against a lookup table with one row per key.

    A small lookup table is broadcast. Otherwise hot keys are estimated from a small sample of
    ``df`` and salted. Pass ``count_on`` to sample a cheaper DataFrame with the same keys instead.
    The estimate affects only partitioning; every row is joined.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    key_counts = _estimate_key_counts(
        df if count_on is None else count_on, on, rows_per_salt
    )
    key_counts = key_counts.selectExpr(*on, "n_rows AS n_left", "1 AS n_right")
    return _salted_join(df, lookup, list(on), how, key_counts, rows_per_salt)


def find_hot_keys(df: DataFrame, on: Sequence[str], above: int) -> DataFrame | None:
    """Return the keys estimated to exceed ``above`` rows, with a broadcast hint, or None.

    Only the top ``BROADCAST_ROWS`` keys are returned. Any other holds a tiny share of the rows.
    """
    key_counts = _estimate_key_counts(df, on, above).where(col("n_rows") > above)
    hot_keys = (
        key_counts.orderBy(desc("n_rows")).limit(BROADCAST_ROWS).select(*on).toArrow()
    )
    return (
        broadcast(df.sparkSession.createDataFrame(hot_keys))
        if hot_keys.num_rows
        else None
    )


def _estimate_key_counts(df: DataFrame, on: Sequence[str], threshold: int) -> DataFrame:
    """Estimate ``n_rows`` per key from a sample sized to detect keys with ``threshold`` rows."""
    fraction = min(1.0, _SAMPLES_PER_SALT / threshold)
    sampled_keys = df.select(*on).sample(fraction, seed=0)
    return sampled_keys.groupBy(*on).agg(expr(f"count(*) / {fraction}D AS n_rows"))


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    key_counts: DataFrame,
    rows_per_salt: int,
) -> DataFrame:
    """Join by salting the larger side of each hot key and replicating the smaller side.

    Only the ``BROADCAST_ROWS`` hottest keys are salted, which bounds the broadcast. Any other key
    accounts for a tiny share of the work and is joined unsalted.

    The salt hashes a row's contents and its source partition id, so even duplicate rows are
    distributed. A retried task sees the same rows, in any order, and assigns the same salts.
    """
    n_joined_sql = "double(greatest(n_left, 1)) * greatest(n_right, 1)"
    n_salts_sql = f"least(ceil({n_joined_sql} / {rows_per_salt}), {MAX_SALTS})"
    hot_keys = (
        key_counts.withColumn("salts", expr(n_salts_sql))
        .where("salts > 1")
        .orderBy(desc("salts"))
        .limit(BROADCAST_ROWS)
        .selectExpr(
            *on,
            "if(n_left >= n_right, salts, 1) AS left_parts",
            "if(n_left >= n_right, 1, salts) AS right_parts",
        )
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return left.join(right, on, how)

    hot_keys_df = broadcast(left.sparkSession.createDataFrame(hot_keys))
    grid_shape = expr("coalesce(left_parts, 1)"), expr("coalesce(right_parts, 1)")
    left, right = (
        side.withColumn("_draw", xxhash64(spark_partition_id(), *side.columns))
        .join(hot_keys_df, on, "left")
        .select(*side.columns, explode_salts(col("_draw"), *grid_shape).alias("salt"))
        for side, explode_salts in (
            (left, explode_grid_row),
            (right, explode_grid_column),
        )
    )
    return left.join(right, [*on, "salt"], how).drop("salt")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in a new column ``rank_col``.

    No task sorts a whole group: a partial top-N runs first, through Spark's own limit pushdown
    for a small ``n`` and through a salted window for a large one.
    """

    def rank_and_filter(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return rows.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")

    if n > _RANK_PUSHDOWN_LIMIT:
        df = rank_and_filter(df, *keys, pmod(xxhash64(*df.columns), _RANKING_SALTS))
    return rank_and_filter(df, *keys)
