"""Chunked streaming of sorted, comma-separated lists that are too large to fit in memory."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def build_sorted_chunks(df: DataFrame, key: str, item: str) -> DataFrame:
    """Concatenate each key's distinct, non-null items into a few large chunks, in ascending order.

    Ranges of a list are sorted and concatenated in parallel. Its chunks are then ordered within one
    partition, where Spark keeps them on disk until :func:`stream_lists` reads them.
    """

    def concat_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(0, pc.run_end_encode(batch[key]).run_ends).astype(
                np.int32
            )
            runs = pa.ListArray.from_arrays(offsets, batch[item].cast(pa.string()))
            yield batch.take(offsets[:-1]).append_column(
                "piece", pc.binary_join(runs, ",")
            )

    sorted_df = (
        df.select(key, item)
        .repartitionByRange(key, item)
        .sortWithinPartitions(key, item)
    )
    chunks = sorted_df.mapInArrow(
        concat_runs, sorted_df.withColumn("piece", lit("")).schema
    )
    return chunks.repartition(key).sortWithinPartitions(key, item).select(key, "piece")


def stream_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[object, Iterator[bytes]]]:
    """Yield each key in a :func:`build_sorted_chunks` partition with its list as byte chunks."""
    chunks = (
        (key.as_py(), chunk) for batch in batches for key, chunk in zip(*batch.columns)
    )
    for key, group in groupby(chunks, itemgetter(0)):
        yield key, (
            b"," * (i > 0) + chunk.as_py().encode()
            for i, (_, chunk) in enumerate(group)
        )
