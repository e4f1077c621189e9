"""Scalable row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, shiftright

from samefirm.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``, ordered by ``order_by``.

    A window function would sort a whole group in one task. Instead, rows are range-partitioned and
    sorted in parallel, and offsets are computed from the partition sizes. ``group_cols`` must be
    non-null. ``df`` is read twice, and rows that tie on ``order_by`` stay in one partition.
    """
    sort_keys = [*group_cols, *order_by]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "numbered"
    )
    indexed = indexed.withColumn("_range", shiftright(output_col, _ROW_BITS))
    running_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        indexed.groupBy(*group_cols, "_range")
        .agg(count("*").alias("_size"), F.max(output_col).alias("_last"))
        .select(*group_cols, "_range", (running_count - col("_last")).alias("_shift"))
    )
    row_number = (col(output_col) + col("_shift")).alias(output_col)
    return indexed.join(offsets, [*group_cols, "_range"]).select(
        *df.columns, row_number
    )
