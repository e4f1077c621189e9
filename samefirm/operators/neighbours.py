"""Exact nearest-neighbour join by TF-IDF cosine similarity.

Short n-grams are so common that joining on them would produce more rows than there are pairs.
Instead, each search space is partitioned into a grid of tiles, each pairing a bounded block of
anchors with a bounded block of pool records. Each tile emits only its local ``top_k`` per anchor,
and a final ranking merges them. This distributes even the largest country evenly over the cluster,
and a pair is only materialized as a row if it is in its tile's top k.

The search speeds up as anchors find better neighbours, so tiles are long on the pool side and
workers stream that side in chunks instead of holding it in memory.
"""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit, xxhash64

from samefirm.columns import (
    ANCHOR,
    CANDIDATE,
    GROUP,
    ID,
    PAIR,
    POOL_SOURCES,
    RANK_DECIMALS,
    SOURCE,
    TEXT,
)
from samefirm.functions.batches import rebatch_by_size, group_consecutive_rows
from samefirm.functions.grams import Vocabulary
from samefirm.functions.ragged import positions_in_runs
from samefirm.functions.scores import round_score
from samefirm.functions.top_cosines import streaming_top_cosines, top_cosines
from samefirm.operators.corpus import Corpus
from samefirm.operators.shards import RECORD_BYTES, ShardPlan
from samefirm.operators.skew import (
    explode_grid_column,
    explode_grid_row,
    top_n_per_group,
)

log = logging.getLogger(__name__)

TOP_K = 10

# Minimum and maximum record bytes per tile side. Long tiles may exceed the maximum.
TILE_SIDE_BYTES = (150_000, 14_000_000)

NEIGHBOUR_SCHEMA = ", ".join(
    [*(f"{name} string" for name in (*PAIR, *GROUP)), "cosine double"]
)

_TILES_PER_CORE = 2
# When there are enough tiles, the pool side may grow by up to this factor.
_LONG_TILE_FACTOR = 16
# Bytes of pool ids and texts that a worker reads per chunk.
_PART_BYTES = 42_000_000
# Restarting an anchor's search costs about as much as loading this many pool records.
_RESTART_COST = 30


def find_nearest_neighbours(
    corpus: Corpus,
    top_k: int = TOP_K,
    tile_side_bytes: tuple[int, int] = TILE_SIDE_BYTES,
) -> DataFrame:
    """Find each anchor's ``top_k`` most similar records in the same country, per pool source.

    Records are ranked by cosine, then by id. There is no threshold, so results may have cosine 0.
    """
    if top_k < 0:
        raise ValueError(f"top_k must not be negative, got {top_k}")

    anchors, pool = prepare_search_inputs(corpus)
    plan = _plan_tiles(anchors.union(pool), tile_side_bytes)
    log.info("searching for neighbours in %d tiles", plan.n_shards)
    grid = xxhash64(ID), col("anchor_blocks"), col("pool_blocks")
    anchors, pool = (
        side.join(plan.table, GROUP).select(
            *side.columns, explode_tiles(*grid).alias("shard")
        )
        for side, explode_tiles in (
            (anchors, explode_grid_row),
            (pool, explode_grid_column),
        )
    )
    anchors_first = [desc("is_anchor")]
    search = partial(_search_long_tile, top_k=top_k, part_bytes=_PART_BYTES)
    candidates = corpus.model.stream(
        anchors.union(pool), plan, anchors_first, search, NEIGHBOUR_SCHEMA
    )
    return rank_neighbours(candidates, top_k)


def replicate_anchors_per_source(anchors: DataFrame) -> DataFrame:
    """Replicate each anchor per pool source, since each source's model vectorizes it differently."""
    return anchors.withColumn(SOURCE, explode(lit(list(POOL_SOURCES))))


def prepare_search_inputs(corpus: Corpus) -> tuple[DataFrame, DataFrame]:
    """Select the id, group and text of the anchors and the pool, with an ``is_anchor`` flag."""
    return tuple(
        side.select(ID, *GROUP, TEXT, lit(is_anchor).alias("is_anchor"))
        for side, is_anchor in (
            (replicate_anchors_per_source(corpus.anchors), True),
            (corpus.pool, False),
        )
    )


def rank_neighbours(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep the ``top_k`` pairs per anchor and source, and add their ``neighbour_rank``."""
    order = [round_score("cosine").desc(), CANDIDATE]
    return top_n_per_group(candidates, [ANCHOR, SOURCE], order, top_k, "neighbour_rank")


def search_tile(
    anchors: pa.RecordBatch, pool: pa.RecordBatch, vocabulary: Vocabulary, top_k: int
) -> pa.Table:
    """Return each anchor's ``top_k`` in a pool block as ``NEIGHBOUR_SCHEMA``. Runs within a task."""
    id_order = pc.sort_indices(pool[ID])
    anchor_idx, pool_idx, cosine = top_cosines(
        anchors[TEXT], pool[TEXT].take(id_order), vocabulary, top_k
    )
    pairs = [
        anchors[ID].take(anchor_idx),
        *pool.select([ID, *GROUP]).take(id_order.take(pool_idx)).columns,
    ]
    return pa.table([*pairs, cosine], [ANCHOR, CANDIDATE, *GROUP, "cosine"])


def _search_long_tile(
    tile: Iterator[pa.RecordBatch], vocabulary: Vocabulary, top_k: int, part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Streaming version of :func:`search_tile`. Expects anchors, then pool records in any order.

    Only the ids of already searched pool records are kept in memory.
    """
    anchors, pool_ids = None, []

    def iter_pool_texts(pool: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
        for chunk in rebatch_by_size(
            (batch.select([ID, TEXT]) for batch in pool), part_bytes
        ):
            chunk = chunk.sort_by(ID)
            pool_ids.append(chunk[ID])
            yield chunk[TEXT]

    for (is_anchor,), batches in group_consecutive_rows(tile, ["is_anchor"]):
        if is_anchor:
            anchors = pa.concat_batches(list(batches))
        elif anchors is not None and top_k > 0:
            anchor_idx, pool_idx, cosine = streaming_top_cosines(
                anchors[TEXT], iter_pool_texts(batches), vocabulary, top_k
            )
            candidate_ids = pa.concat_arrays(pool_ids).take(pool_idx)
            rank_order = np.lexsort(
                (
                    pc.rank(candidate_ids).to_numpy(),
                    -cosine.round(RANK_DECIMALS),
                    anchor_idx,
                )
            )
            top_idx = rank_order[positions_in_runs(anchor_idx[rank_order]) < top_k]
            anchor_ids, *group_columns = (
                anchors.select([ID, *GROUP]).take(anchor_idx[top_idx]).columns
            )
            columns = [
                anchor_ids,
                candidate_ids.take(top_idx),
                *group_columns,
                cosine[top_idx],
            ]
            yield pa.record_batch(columns, [ANCHOR, CANDIDATE, *GROUP, "cosine"])


def _plan_tiles(records: DataFrame, tile_side_bytes: tuple[int, int]) -> ShardPlan:
    """Plan the tile grid for each group that has both anchors and pool records.

    Each pool block restarts every anchor's search, and each anchor block re-indexes the pool.
    Re-indexing is much cheaper, so it is mostly the anchors that are split further, until the
    grids together have enough tiles to keep all cores busy. Anchor blocks are at most half the
    maximum tile side.
    """
    min_bytes, max_bytes = tile_side_bytes
    cores = records.sparkSession.sparkContext.defaultParallelism
    total_bytes = f"sum(double({RECORD_BYTES}))"
    group_sizes = (
        records.groupBy(*GROUP)
        .agg(
            expr(f"{total_bytes} FILTER (WHERE is_anchor) AS anchor_bytes"),
            expr(f"{total_bytes} FILTER (WHERE NOT is_anchor) AS pool_bytes"),
        )
        .dropna()
    )
    total_work = group_sizes.selectExpr("sum(anchor_bytes * pool_bytes) AS all_work")
    target_tiles = f"{_TILES_PER_CORE * cores} * anchor_bytes * pool_bytes / all_work"
    min_anchor_blocks = f"ceil(2 * anchor_bytes / {max_bytes})"
    optimal_pool_blocks = (
        f"rint(sqrt({target_tiles} * pool_bytes / ({_RESTART_COST} * anchor_bytes)))"
    )
    target_pool_blocks = f"least(pool_bytes / {max_bytes}, {target_tiles} / {min_anchor_blocks}, {optimal_pool_blocks})"
    target_anchor_blocks = (
        f"least(anchor_bytes / {min_bytes}, {target_tiles} / pool_blocks)"
    )
    grids = group_sizes.crossJoin(broadcast(total_work)).selectExpr(
        *GROUP,
        f"ceil(greatest(pool_bytes / {_LONG_TILE_FACTOR * max_bytes}, {target_pool_blocks})) AS pool_blocks",
        f"ceil(greatest({min_anchor_blocks}, {target_anchor_blocks})) AS anchor_blocks",
        "anchor_blocks * pool_blocks AS n_shards",
        "anchor_bytes * pool_bytes / n_shards AS tile_work",
    )
    return ShardPlan.of(grids, work="tile_work")
