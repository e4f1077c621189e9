"""Helpers for streaming Parquet files from a directory and running jobs on those streams.

Every job checkpoints its offsets and state in ``<output>/_progress``. On restart, Spark replays
the unfinished batch with the same rows. Appends go through the file sink's commit log and merges
are idempotent, so a restart neither loses nor duplicates data.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from samefirm.columns import RECORD_COLUMNS
from samefirm.operators.skew import estimate_size_bytes
from samefirm.workspace import new_scratch_path, scratch_space

RECORD_SCHEMA = ", ".join(f"{column} string" for column in RECORD_COLUMNS)
BACKFILL_BATCHES = 3

_FILE_BYTES = 32_000_000
_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_feed(
    spark: SparkSession, feed_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in ``feed_dir`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)


@contextmanager
def backfill(
    table: DataFrame, schema: str, n_batches: int = BACKFILL_BATCHES
) -> Iterator[DataFrame]:
    """Replay a static table, unchanged, as a stream of about ``n_batches`` micro-batches.

    A streaming query's shuffle partition count is fixed when it first starts, and every batch
    commits state for each partition. Within this context the count is tuned to the table size.
    """
    spark = table.sparkSession
    feed_dir = new_scratch_path(spark, "feed")
    files_per_batch = 1 + estimate_size_bytes(table) // (n_batches * _FILE_BYTES)
    n_files = files_per_batch * n_batches
    table.repartition(n_files).write.parquet(feed_dir)

    original_partitions = spark.conf.get(_PARTITIONS_SETTING)
    spark.conf.set(
        _PARTITIONS_SETTING, max(n_files, spark.sparkContext.defaultParallelism)
    )
    try:
        yield read_feed(spark, feed_dir, schema, files_per_batch)
    finally:
        spark.conf.set(_PARTITIONS_SETTING, original_partitions)


def append_to(stream: DataFrame, path: str, interval: str | None) -> StreamingQuery:
    """Append a stream to the Parquet table at ``path`` with exactly-once semantics."""
    return _writer(stream, path, interval).format("parquet").start(path)


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each batch's new or updated rows to ``write_batch``, which must be idempotent."""
    return for_each_numbered_batch(
        stream, lambda batch_df, _: write_batch(batch_df), path, interval
    )


def for_each_numbered_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but also pass the batch id, which is stable across replays.

    Intermediate tables are deleted after each batch is written, since the stream is unbounded.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return (
        _writer(stream, path, interval)
        .outputMode("update")
        .foreachBatch(run_batch)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _writer(stream: DataFrame, path: str, interval: str | None) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval``, such as "1 minute".

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", f"{path}/_progress").trigger(
        **trigger
    )
