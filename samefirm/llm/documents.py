"""Helpers for document DataFrames, shared by several operators."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from samefirm.operators.skew import join_many_to_one
from samefirm.workspace import materialize

# Bytes of text a task processes at a time. Derived arrays use about 30 times as much memory.
SLICE_BYTES = 2_000_000
# Per-row overhead added to the text size, which bounds the row count when texts are very short.
ROW_BYTES = 64

_COPIES_PER_TASK = 50_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept``, deduplicated and with all their columns.

    The key is a string so that the deduplication and the join share one shuffle; a struct key
    would be cast for the join.
    """
    kept_keys = decisions.where("kept").selectExpr(
        "string(struct(doc_id, text_hash)) AS key"
    )
    keyed = documents.select(
        row_key().cast("string").alias("key"), struct("*").alias("document")
    )
    return (
        keyed.dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("document.*")
    )


def with_copy_numbers(texts: DataFrame, part_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``copy`` salt column for partitioning, and return the rows and their size in bytes.

    Identical rows always hash to the same partition. Duplicates that together exceed ``part_bytes``
    are therefore counted and regenerated with distinct ``copy`` numbers. All other rows get 0.
    """
    keyed = texts.withColumn("key", row_key())
    sizes = keyed.groupBy("key").agg(
        count("*").alias("copies"),
        F.sum(octet_length("text") + ROW_BYTES).alias("bytes"),
    )
    sizes = materialize(sizes, "text-sizes")
    is_skewed = expr(f"copies > 1 AND bytes > {part_bytes}")
    skewed_copies = F.sum(when(is_skewed, col("copies")))
    n_bytes, n_copies = sizes.agg(zeroifnull(F.sum("bytes")), skewed_copies).first()
    if not n_copies:
        return texts.withColumn("copy", lit(0)), n_bytes

    joined = join_many_to_one(
        keyed, materialize(sizes.where(is_skewed), "repeated-rows"), ["key"], "left"
    )
    skewed_rows = joined.where("copies IS NOT NULL").distinct()
    salted = explode_copies(skewed_rows, "key", n_copies).select(*texts.columns, "copy")
    return (
        salted.union(joined.where("copies IS NULL").select(*texts.columns, lit(0))),
        n_bytes,
    )


def explode_copies(rows: DataFrame, key: str, n_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbered by ``copy``, for ``n_copies`` rows in total.

    The partition count is explicit because Spark would coalesce the small input into one task.
    """
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1, copies, {_COPIES_PER_TASK})) AS first"
        )
        .repartition(partition_count(rows, n_copies, _COPIES_PER_TASK), key, "first")
        .withColumn("last", least("copies", col("first") + _COPIES_PER_TASK - 1))
        .withColumn("copy", explode(sequence("first", "last")))
        .drop("copies", "first", "last")
    )


def partition_count(frame: DataFrame, total_size: float, max_size: float) -> int:
    """Return the number of partitions needed for at most ``max_size`` each, at least one per core."""
    return max(
        frame.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / max_size),
    )


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` in the shared directory and clean up its upstream shuffle files.

    Spark would otherwise keep them until the next garbage collection, so a multi-step job would
    need disk space for all of its shuffles at once.
    """
    conf = frame.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(frame, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column in slices of bounded size, never splitting a text."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy() + ROW_BYTES)
            starts = np.flatnonzero(
                np.diff(cumulative_bytes // slice_bytes, prepend=-1)
            )
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                yield func(texts[start:end])

    return map_slices(text_or_empty())


def balanced_sample(rows: DataFrame, label: str, hash_col: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by a hash of ``hash_col``, with an equal quota per label."""
    counts = materialize(
        rows.groupBy(label).agg(count("*").alias("n_labelled")), "label-counts"
    )
    quota = size / max(1, counts.count())
    sample_key = pmod(xxhash64(hash_col), 1 << 40) / (1 << 40) * col("n_labelled")
    sampled = join_many_to_one(rows, counts, [label]).where(sample_key < quota)
    return sampled.orderBy(sample_key, label).limit(size).select(*rows.columns)


def with_prefix_sum(
    rows: DataFrame,
    value_col: str,
    order: str,
    shelf_bits: int,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` per ``group``, sorted by ``order``.

    To avoid loading a whole group into one task, rows are bucketed by ``order >> shelf_bits`` and
    summed within each bucket. Only the bucket totals are combined across the group.
    """

    def exclusive_sum(keys: Sequence[Column | str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value_col).over(window) - col(value_col)

    bucket_keys = [*group, "shelf"]
    bucketed = rows.withColumn("shelf", shiftright(order, shelf_bits))
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *bucket_keys, exclusive_sum(group or [lit(0)], "shelf").alias("offset")
    )
    prefix_sum = col("offset") + exclusive_sum(bucket_keys, order)
    return bucketed.join(offsets, bucket_keys).select(
        *rows.columns, prefix_sum.alias("before")
    )
