"""TF-IDF over character n-grams, with one model for each *group*: a country and a pool source.

A vector is twenty times the size of its source text, so vectors are never stored or shuffled.
Instead, texts are split into shards of bounded size, each shard receives only the model it needs,
and its task builds the vectors on the fly. Nothing depends on the number of countries.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod, row_number
from pyspark.sql.types import StructType

from samefirm.columns import COUNTRY, GROUP, ID, SOURCE, TEXT
from samefirm.functions.batches import (
    to_single_batch,
    rebatch_by_size,
    release_memory,
    group_consecutive_rows,
    split_by,
)
from samefirm.functions.grams import (
    Vocabulary,
    count_ngrams,
    tokenize_texts,
    paired_cosines,
    vectorize,
)
from samefirm.operators.shards import RECORD_BYTES, ShardPlan
from samefirm.workspace import checkpoint

NGRAM_SIZES = (2, 3, 4)
MIN_RECORDS_PER_NGRAM = 2
MAX_NGRAMS = 10_000

_NGRAM_SALTS = 64
# Weight rows are much larger than their source text, so shards are made smaller by this factor.
_WEIGHT_ROWS_FACTOR = 8
# Input bytes per batch when exploding n-grams, which takes hundreds of times as much memory.
_NGRAM_BATCH_BYTES = 100_000

ShardTask = Callable[[pa.RecordBatch, Vocabulary], pa.Table]
StreamTask = Callable[[Iterator[pa.RecordBatch], Vocabulary], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class TfidfModel:
    """Fitted TF-IDF models, stored as one row per group with its vocabulary in array columns."""

    groups: DataFrame
    gram_sizes: Sequence[int]

    @classmethod
    def fit(
        cls,
        pool: DataFrame,
        gram_sizes: Sequence[int] = NGRAM_SIZES,
        min_records: int = MIN_RECORDS_PER_NGRAM,
        max_grams: int = MAX_NGRAMS,
    ) -> "TfidfModel":
        """Fit on normalized pool records.

        Each vocabulary is the ``max_grams`` most frequent n-grams that occur in at least
        ``min_records`` records, with ties broken lexicographically. An n-gram that occurs in df of
        N records has an IDF of ``ln((1 + N) / (1 + df)) + 1``.
        """
        # The empty n-gram always ranks first, and its document frequency is N.
        ranked = _select_top_ngrams(
            _compute_partial_counts(pool, gram_sizes), min_records, 1 + max_grams
        )
        vocab = ranked.selectExpr(
            *GROUP, "top[0].df AS n", f"slice(top, 2, {max_grams}) AS kept"
        )
        idf = "transform(kept.df, df -> ln((1 + n) / (1 + df)) + 1) AS idf"
        groups = vocab.selectExpr(
            *GROUP, "kept.gram", "kept.df", "kept.total_count", idf
        )
        return cls(checkpoint(groups), gram_sizes)

    def vocabulary(self) -> DataFrame:
        """Return one row per group and n-gram, with its ``df``, ``total_count`` and ``idf``."""
        return self.groups.selectExpr(
            *GROUP, "inline(arrays_zip(gram, df, total_count, idf))"
        )

    def transform(self, records: DataFrame) -> DataFrame:
        """Return the non-zero weights of each record's unit vector, using its group's model."""

        def compute_weights(shard: pa.RecordBatch, vocabulary: Vocabulary) -> pa.Table:
            vectors = vectorize(shard[TEXT], vocabulary)
            row_indices = vectors.grams.row_of_item()
            columns = {
                ID: shard[ID].take(row_indices),
                SOURCE: shard[SOURCE].take(row_indices),
                "gram": vocabulary.grams.take(vectors.grams.items),
                "weight": vectors.weights,
            }
            return pa.table(columns)

        plan = ShardPlan.even(records, f"{_WEIGHT_ROWS_FACTOR}L * ({RECORD_BYTES})")
        rows = plan.deal_out(records.select(ID, *GROUP, TEXT), [ID])
        schema = f"{ID} string, {SOURCE} string, gram string, weight double"
        return self.apply(rows, plan, compute_weights, schema)

    def fill_cosines(
        self,
        rows: DataFrame,
        plan: ShardPlan,
        left_col: str,
        right_col: str,
        output_col: str,
    ) -> DataFrame:
        """In sharded rows, fill ``output_col`` nulls with two text columns' cosine similarity."""

        def fill_shard(shard: pa.RecordBatch, vocabulary: Vocabulary) -> pa.Table:
            cosines = shard[output_col].to_numpy(zero_copy_only=False, writable=True)
            null_indices = np.flatnonzero(np.isnan(cosines))
            texts = shard[left_col].take(null_indices), shard[right_col].take(
                null_indices
            )
            cosines[null_indices] = paired_cosines(*texts, vocabulary)
            return pa.table(
                shard.set_column(
                    shard.column_names.index(output_col), output_col, cosines
                )
            )

        return self.apply(rows, plan, fill_shard, rows.drop("shard").schema)

    def apply(
        self,
        rows: DataFrame,
        plan: ShardPlan,
        task: ShardTask,
        schema: StructType | str,
    ) -> DataFrame:
        """Run ``task`` on each ``shard`` of ``rows`` with the vocabulary of the shard's group.

        A group without a model gets an empty vocabulary.
        """
        sizes = self.gram_sizes
        columns = [column for column in rows.columns if column != "shard"]

        def process_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
            grams, idf = (
                model[name].combine_chunks().flatten() for name in ("gram", "idf")
            )
            vocabulary = Vocabulary(grams, idf.to_numpy(), sizes)
            result = task(to_single_batch(shard.select(columns)), vocabulary)
            # Spark rotates through its workers, so in a long job each would hold a shard's memory.
            release_memory()
            return result

        models = plan.copy_to_shards(self.groups.select(*GROUP, "gram", "idf"))
        return (
            plan.grouped(rows)
            .cogroup(plan.grouped(models))
            .applyInArrow(process_shard, schema)
        )

    def stream(
        self,
        rows: DataFrame,
        plan: ShardPlan,
        order: Sequence[Column],
        task: StreamTask,
        schema: StructType | str,
    ) -> DataFrame:
        """Like :meth:`apply`, but stream batches in ``order`` for shards too large for memory."""
        sizes = self.gram_sizes
        shard_key = ["shard", *GROUP]
        columns = [column for column in rows.columns if column != "shard"]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard in group_consecutive_rows(batches, shard_key):
                first = next(shard)
                n_models = int(first["is_model"][0].as_py())
                grams, idf = (
                    first[name][:n_models].flatten() for name in ("gram", "idf")
                )
                data_batches = (
                    batch.select(columns) for batch in chain([first[n_models:]], shard)
                )
                yield from task(data_batches, Vocabulary(grams, idf.to_numpy(), sizes))
                release_memory()

        models = plan.copy_to_shards(self.groups.select(*GROUP, "gram", "idf"))
        models = models.withColumn("is_model", lit(True))
        # Spark passes empty arrays to Python many times faster than a long run of null ones.
        rows = rows.selectExpr(
            "*", "array() AS gram", "array() AS idf", "false AS is_model"
        )
        combined = plan.dealt(rows.unionByName(models, allowMissingColumns=True)).drop(
            "task"
        )
        return combined.sortWithinPartitions(
            *shard_key, desc("is_model"), *order
        ).mapInArrow(process_partition, schema)


def char_ngrams(
    records: DataFrame, gram_sizes: Sequence[int] = NGRAM_SIZES
) -> DataFrame:
    """Return one row per record and distinct n-gram of its space-padded tokens, with its count."""
    schema = f"{ID} string, gram string, n_occurrences bigint"
    return records.select(ID, TEXT).mapInArrow(
        partial(_explode_ngrams, gram_sizes), schema
    )


def _explode_ngrams(
    sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, _NGRAM_BATCH_BYTES):
        tokenized = tokenize_texts(batch[TEXT], sizes)
        ngrams, counts = count_ngrams(tokenized)
        columns = [
            batch[ID].take(ngrams.row_of_item()),
            tokenized.grams.take(ngrams.items),
            counts,
        ]
        yield pa.record_batch(columns, [ID, "gram", "n_occurrences"])


def _compute_partial_counts(pool: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
    """Count n-grams per group within each batch, so that only partial aggregates are shuffled.

    Every record also counts the empty n-gram, as often as all its other n-grams combined.
    """

    def count_group(records: pa.RecordBatch) -> pa.RecordBatch:
        tokenized = tokenize_texts(records[TEXT], gram_sizes)
        ngrams, counts = count_ngrams(tokenized)
        totals = np.bincount(ngrams.items, counts).astype(np.int64)
        columns = {
            **{
                name: pa.repeat(records[name][0], len(tokenized.grams) + 1)
                for name in GROUP
            },
            "gram": pa.concat_arrays([tokenized.grams, pa.array([""])]),
            "df": np.append(np.bincount(ngrams.items), len(records)),
            "total_count": np.append(totals, totals.sum()),
        }
        return pa.record_batch(columns)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield from map(count_group, split_by(batch, GROUP))
        release_memory()

    schema = (
        f"{COUNTRY} string, {SOURCE} string, gram string, df bigint, total_count bigint"
    )
    return pool.select(*GROUP, TEXT).mapInArrow(count_partition, schema)


def _select_top_ngrams(
    partial_counts: DataFrame, min_records: int, n: int
) -> DataFrame:
    """Return a sorted array ``top`` per group that starts with its ``n`` most frequent n-grams.

    Counts are partially aggregated in each task before the shuffle by n-gram. The top ``n`` are
    then taken per salt bucket, so no task sees all the n-grams of a country.
    """
    salt = pmod(F.hash("gram"), _NGRAM_SALTS)
    salted_window = Window.partitionBy(salt, *GROUP).orderBy(
        desc("total_count"), "gram"
    )
    top_sql = "sort_array(collect_list(struct(-total_count AS rank, gram, df, total_count))) AS top"
    return (
        partial_counts.groupBy("gram", *GROUP)
        .agg(F.sum("df").alias("df"), F.sum("total_count").alias("total_count"))
        .where(f"df >= {min_records}")
        .withColumn("rank", row_number().over(salted_window))
        .where(f"rank <= {n}")
        .groupBy(*GROUP)
        .agg(expr(top_sql))
    )
