"""Set intersection sizes: a cheap upper bound from bitmaps, and exact counts computed in tiles.

A DataFrame of sets has the columns ``node``, ``size`` and ``shared``. The last holds the hashes of
the members that also occur in another set.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from samefirm.functions.ragged import Ragged, sum_runs
from samefirm.llm.corpus_counts import group_round_robin
from samefirm.llm.documents import partition_count, staged
from samefirm.llm.words import from_lists, is_run_start
from samefirm.operators.skew import join_many_to_one

_BITMAP_WORD_COLUMNS = [f"bits_{n}" for n in range(16)]
BITMAP_COLUMNS = ("n_shared", *_BITMAP_WORD_COLUMNS)

MEMBERS_PER_BLOCK = 150_000
# Smaller sets count as this many members, to bound the number of pairs per tile.
_MIN_MEMBERS = 500
_COUNT_COLUMNS = ["size", "other_size", "overlap"]


def with_bitmaps(sets: DataFrame) -> DataFrame:
    """Compute ``BITMAP_COLUMNS`` for each ``node``. Every shared member flips one of 1,024 bits."""

    @arrow_udf("array<long>")
    def to_bitmap(shared: pa.Array) -> pa.Array:
        members = from_lists(shared)
        words, bits = np.divmod(members.items % (64 * len(_BITMAP_WORD_COLUMNS)), 64)
        bitmaps = np.zeros(members.n_rows * len(_BITMAP_WORD_COLUMNS), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            members.row_of_item() * len(_BITMAP_WORD_COLUMNS) + words,
            1 << bits,
        )
        return Ragged(
            len(_BITMAP_WORD_COLUMNS) * np.arange(members.n_rows + 1), bitmaps
        ).to_arrow()

    df = sets.select(
        "node", size("shared").alias("n_shared"), to_bitmap("shared").alias("bits")
    )
    word_exprs = (f"bits[{n}] AS {name}" for n, name in enumerate(_BITMAP_WORD_COLUMNS))
    return df.selectExpr("node", "bigint(n_shared)", *word_exprs)


def overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two sets, given their ``BITMAP_COLUMNS``.

    The second set's columns are prefixed with ``other_``. Each differing bit implies a member of
    the symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_WORD_COLUMNS
    )
    return expr(f"(n_shared + other_n_shared - ({hamming_sql})) DIV 2")


class SetTiles(NamedTuple):
    """Materialized ``sets`` hashed into ``n_blocks``. A *tile* holds the pairs between two blocks.

    A set is shuffled at most once per tile that needs it, however many pairs it has in that tile.
    """

    sets: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, sets: DataFrame) -> "SetTiles":
        """Create a tiling with about ``MEMBERS_PER_BLOCK`` members per block."""
        n_members = sets.agg(F.sum(greatest("size", lit(_MIN_MEMBERS)))).first()[0] or 0
        n_blocks = partition_count(sets, n_members, MEMBERS_PER_BLOCK)
        return cls(sets.select("node", "size", "shared"), n_blocks)

    def overlaps(self, pairs: DataFrame) -> DataFrame:
        """Add ``size``, ``other_size`` and ``overlap`` to materialized ``(node, other)`` pairs."""
        blocks = [pmod(xxhash64(column), self.n_blocks) for column in ("node", "other")]
        tiled_pairs = pairs.withColumn(
            "tile", xxhash64(least(*blocks), greatest(*blocks))
        )
        node_tiles = tiled_pairs.select(
            "tile", explode(array("node", "other")).alias("node")
        )
        node_tiles = staged(node_tiles.groupBy("node", "tile").count(), "needed-sets")
        with_sizes = join_many_to_one(node_tiles, self.sets.drop("shared"), ["node"])
        total_load = with_sizes.selectExpr("zeroifnull(sum(size + count))").first()[0]
        n_shards = partition_count(pairs, total_load, 2 * MEMBERS_PER_BLOCK)

        shard = pmod("tile", n_shards).alias("shard")
        node_shards = node_tiles.select("node", shard).distinct()
        columns = pairs.columns
        replicated_sets = join_many_to_one(
            node_shards, self.sets, ["node"], count_on=node_tiles
        )
        sides = tiled_pairs.select(*columns, shard), replicated_sets
        grouped_pairs, grouped_sets = (
            group_round_robin(side, "shard", n_shards) for side in sides
        )
        return grouped_pairs.cogroup(grouped_sets).applyInArrow(
            lambda shard_pairs, shard_sets: _with_overlaps(
                shard_pairs.select(columns), shard_sets
            ),
            pairs.withColumns(
                dict.fromkeys(_COUNT_COLUMNS, lit(None).cast("long"))
            ).schema,
        )


def _with_overlaps(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    offsets, hashes = from_lists(sets["shared"].combine_chunks())
    members = Ragged(offsets, pd.factorize(hashes)[0])
    in_right_set = np.zeros(len(hashes), np.int8)
    nodes = sets["node"].combine_chunks()
    left, right = (
        pc.index_in(pairs[column], nodes).to_numpy() for column in ("node", "other")
    )

    overlaps = np.zeros(len(pairs), np.int64)
    order = np.argsort(right)
    for pair_indices in np.split(order, np.flatnonzero(is_run_start(right[order]))[1:]):
        row = right[pair_indices[0]]
        right_members = members.items[offsets[row] : offsets[row + 1]]
        member_indices, lengths = members.locate(left[pair_indices])
        in_right_set[right_members] = 1
        overlaps[pair_indices] = sum_runs(
            in_right_set[members.items[member_indices]], lengths
        )
        in_right_set[right_members] = 0
    counts = [sets["size"].take(left), sets["size"].take(right), overlaps]
    return pa.table(pairs.columns + counts, pairs.column_names + _COUNT_COLUMNS)
