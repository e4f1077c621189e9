"""Split the rows of each country and pool source into shards that fit in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from samefirm.columns import COUNTRY, GROUP, SOURCE, TEXT
from samefirm.operators.skew import BROADCAST_ROWS, join_many_to_one
from samefirm.workspace import materialize

# Estimated record size: the text plus a fixed overhead for the other columns.
RECORD_BYTES = f"octet_length({TEXT}) + 32"
# Minimum and maximum shard size in bytes.
SHARD_BYTES = (500_000, 8_000_000)

_SHARDS_PER_TASK = 16
# Assigning many minute-long shards to each task would cause stragglers.
_LONG_SHARDS_PER_TASK = 2
_MOST_TASKS = 100_000
_COPIES_PER_TASK = 1_000


@dataclass(frozen=True)
class ShardPlan:
    """A sharding plan, backed by a table with the ``n_shards`` of each group."""

    table: DataFrame
    n_shards: int

    @classmethod
    def of(cls, table: DataFrame, work: str | None = None) -> "ShardPlan":
        """Evaluate ``table`` and build a plan. A small table is broadcast, a large one is not.

        For long-running shards, ``work`` names a column with their estimated cost. If the table is
        small, shards are then numbered globally by descending cost, so the most expensive ones
        start first and run in different tasks.
        """
        spark = table.sparkSession
        head = table.limit(BROADCAST_ROWS + 1).toArrow()
        if head.num_rows <= BROADCAST_ROWS:
            if work:
                head = head.sort_by([(work, "descending")])
                shard_counts = head["n_shards"].to_numpy()
                head = head.append_column(
                    "first_shard", [np.cumsum(shard_counts) - shard_counts]
                )
            table = broadcast(spark.createDataFrame(head))
            n_shards = sum(head["n_shards"].to_pylist())
        else:
            table = materialize(table, "shards")
            n_shards = table.selectExpr("sum(n_shards)").first()[0]
        return cls(table, n_shards)

    @classmethod
    def even(cls, rows: DataFrame, row_bytes: str) -> "ShardPlan":
        """Plan one shard per core for each group, subject to the ``SHARD_BYTES`` limits.

        ``row_bytes`` is an SQL expression for the size of a row.
        """
        min_bytes, max_bytes = SHARD_BYTES
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        group_bytes = f"sum({row_bytes})"
        n_shards = f"ceil(greatest({group_bytes} / {max_bytes}, least({group_bytes} / {min_bytes}, {parallelism})))"
        return cls.of(rows.groupBy(*GROUP).agg(expr(f"{n_shards} AS n_shards")))

    def deal_out(self, rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
        """Assign each row a ``shard`` of an :meth:`even` plan by hashing a low-skew ``key``."""
        shard = pmod(xxhash64(*key), "n_shards").alias("shard")
        return rows.join(self.table, GROUP).select(*rows.columns, shard)

    def copy_to_shards(self, group_rows: DataFrame) -> DataFrame:
        """Replicate each group's single row to every ``shard`` of that group.

        A grid's shard count is quadratic in the blocks per side, so shard ids are never built as
        one array. The id range is split into stripes and then into batches, which limits each task
        to a few batches of copies.
        """

        def split_ranges(ranges: DataFrame, step_sql: str) -> DataFrame:
            range_starts = ranges.selectExpr(
                "*", f"explode(sequence(first, last, {step_sql})) AS next"
            )
            range_end = expr(f"least(last, next + {step_sql} - 1)")
            return range_starts.withColumns(
                {"first": col("next"), "last": range_end}
            ).drop("next")

        batches = self.table.selectExpr(*GROUP, "0L AS first", "n_shards - 1 AS last")
        n_tasks = min(1 + self.n_shards // _COPIES_PER_TASK, _MOST_TASKS)
        if n_tasks == 1:
            batches = batches.join(group_rows, GROUP)
        else:
            stripes = split_ranges(
                batches, f"ceil(sqrt(last - first + 1)) + {_COPIES_PER_TASK}"
            )
            stripes = join_many_to_one(stripes, group_rows, GROUP).repartition(
                n_tasks, *GROUP, "first"
            )
            batches = split_ranges(stripes, f"{_COPIES_PER_TASK}L").repartition(
                n_tasks, *GROUP, "first"
            )
        return batches.selectExpr(
            *group_rows.columns, "explode(sequence(first, last)) AS shard"
        )

    def grouped(self, rows: DataFrame) -> GroupedData:
        """Partition rows by task and group them by shard."""
        return self.dealt(rows).groupBy("shard", *GROUP, "task")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Partition rows by the ``task`` assigned to their shard."""
        shard_offset = F.hash(COUNTRY, SOURCE)
        shards_per_task = _SHARDS_PER_TASK
        if "first_shard" in self.table.columns:
            rows = rows.join(self.table.select(*GROUP, "first_shard"), GROUP)
            shard_offset = col("first_shard")
            shards_per_task = _LONG_SHARDS_PER_TASK
        partitioned = partition_round_robin(
            rows, shard_offset + col("shard"), self.n_shards, shards_per_task
        )
        return partitioned.drop("first_shard")


def partition_round_robin(
    rows: DataFrame,
    number: Column,
    n_shards: int,
    shards_per_task: int = _SHARDS_PER_TASK,
) -> DataFrame:
    """Partition rows by a new ``task`` column derived from the shard ``number``.

    Shards are small in bytes but compute-heavy, so they are assigned to tasks round-robin instead
    of being hash-partitioned and then coalesced by size.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        parallelism * (1 + n_shards // (parallelism * shards_per_task)), _MOST_TASKS
    )
    with_task = rows.withColumn("task", pmod(number, n_tasks).cast("int"))
    return with_task.repartitionById(n_tasks, "task")
