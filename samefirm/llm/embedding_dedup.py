"""Near-duplicate clustering of embeddings, using a similarity join on spherical-cap filters.

Identical vectors are collapsed into one node, which is indexed under every filter it passes. The
initial join carries only 16-byte sketches, so a full vector is shuffled only to filters where it
has a candidate match. Cosine similarities are then verified in double precision. Each pair is
counted in its first shared filter, and tasks return link counts and spanning trees rather than
every pair in a cluster.

Vectors within half the threshold angle of a common centre form a ball and are all pairwise linked.
Large near-duplicate clusters are detected as balls, and their links are counted without pairwise
comparisons.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from samefirm.functions.batches import to_single_batch, rebatch_by_size, split_by
from samefirm.functions.ragged import Ragged, sum_runs
from samefirm.llm.cap_filters import (
    MIN_DIMENSION,
    CapFilters,
    centred_cosines,
    fit_centre,
    sketch_radius,
    normalize_rows,
)
from samefirm.llm.documents import partition_count, staged
from samefirm.llm.words import from_lists, mix, is_run_start
from samefirm.operators.clusters import connected_components
from samefirm.operators.skew import join_many_to_one

VECTORS_PER_FILTER = 16
# Share of the false negative budget allocated to the sketches; the rest goes to the filters.
_SKETCH_LOSS = 0.05
# Number of vector components verified per shard (a group of cells).
_COMPONENTS_PER_SHARD = 2_000_000

_POSTING_COLUMNS = ("filter", "node", "high", "low", "radius")
_IS_VALID_EMBEDDING = "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"


class _FilterConfig(NamedTuple):
    """The ``filters`` for vectors centred on ``centre``, and the sketches' Hamming ``radius``."""

    filters: CapFilters
    centre: np.ndarray
    radius: int


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with cosine similarity of at least ``threshold``, with no false positives.

    A pair exactly at the threshold is found with probability ``recall`` regardless of table size,
    and closer pairs with higher probability. A recall of 1 skips the filters and runs an exact,
    tiled all-pairs comparison. Filters with more than ``tile_size`` vectors are also tiled.

    A sample of up to ``sample_size`` vectors is used to detect directional bias. If there is any,
    vectors are centred near their mean before filtering, and recall holds on average over them.
    """

    threshold: float = 0.9
    recall: float = 0.99
    tile_size: int = 512
    sample_size: int = 2_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.recall <= 1:
            raise ValueError("threshold must be in (0, 1) and recall in (0, 1]")

    def components(self, embeddings: DataFrame) -> DataFrame:
        """Assign each (``vec_id``, ``embedding``) row to a connected component of near-duplicates.

        Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
        ``kept`` (whether that id is the row's own). Null, empty or zero vectors and those with null
        or non-finite values are never linked, nor are vectors of different dimensions. Duplicate
        rows link like any identical vectors. ``component_id`` is null if all the ids are null.
        """
        digest = "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low)"
        rows = embeddings.selectExpr(
            "bigint(vec_id) AS vec_id",
            "embedding",
            f"if({_IS_VALID_EMBEDDING}, {digest}, NULL) AS digest",
        )
        valid = rows.where("digest IS NOT NULL")
        distinct = valid.groupBy("digest").agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
        nodes = staged(
            distinct.withColumn("node", monotonically_increasing_id()), "vectors"
        )

        sparse, dense = self._postings(nodes)
        assignments = self._screened(sparse)
        balls = nodes.selectExpr("node", "node AS ball").limit(0)
        if dense is not None:
            balls = self._balls(dense, nodes)
            assignments = assignments.union(self._tiled(dense, balls))
        links = self._verify(assignments, nodes, balls).union(
            _link_within_balls(balls, nodes)
        )
        clustered = join_many_to_one(
            valid.drop("embedding"), _summarize_components(nodes, links), ["digest"]
        )
        invalid = rows.where("digest IS NULL").selectExpr("vec_id", "0L", "vec_id")
        linked = clustered.select("vec_id", "n_links", "component_id")
        return linked.union(invalid).withColumn("kept", expr("vec_id <=> component_id"))

    def _postings(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Build (``filter``, ``node``, sketch) postings, split into sparse and dense filters."""
        dimension = size("embedding").cast("long")
        if self.recall == 1:
            postings = nodes.select(dimension, "node", *[lit(0)] * 3).toDF(
                *_POSTING_COLUMNS
            )
            return postings.limit(0), staged(postings, "postings")

        # Dimensions that round up to the same power of two share a config, giving fewer than 32.
        power = ceil(log2(greatest(dimension, lit(MIN_DIMENSION))))
        shapes = nodes.groupBy(power).agg(F.max(dimension), count("*")).collect()
        configs = {
            n: self._design(nodes.where(power == n), *shape) for n, *shape in shapes
        }
        with_dims = nodes.withColumns({"dimension": dimension, "power": power})
        schema = ", ".join(f"{name} long" for name in _POSTING_COLUMNS)
        decoded = with_dims.mapInArrow(
            lambda batches: _decode(batches, configs), schema
        )
        postings = staged(decoded, "postings")
        sizes = postings.groupBy("filter").count()
        dense_filters = staged(
            sizes.where(col("count") > self.tile_size), "crowded-filters"
        )
        if dense_filters.isEmpty():
            return postings, None
        return tuple(
            join_many_to_one(postings, dense_filters, ["filter"], how)
            for how in ("anti", "semi")
        )

    def _design(
        self, nodes: DataFrame, dimension: int, n_vectors: int
    ) -> _FilterConfig:
        """Build the filter config for ``n_vectors`` nodes with up to ``dimension`` dimensions."""
        sampled_rows = (
            nodes.orderBy("digest")
            .limit(self.sample_size)
            .select("embedding")
            .toArrow()
        )
        sample = _pad_and_normalize(
            sampled_rows["embedding"].combine_chunks(), dimension
        )
        n_filters = n_vectors / VECTORS_PER_FILTER
        miss_rate = 1 - self.recall
        centre = fit_centre(sample, n_vectors, n_filters, self.threshold)
        cosines = centred_cosines(centre, sample, self.threshold)
        recall = self.recall + _SKETCH_LOSS * miss_rate
        filters = CapFilters.design(dimension, n_filters, cosines, recall, self.seed)
        return _FilterConfig(
            filters, centre, sketch_radius(cosines, _SKETCH_LOSS * miss_rate)
        )

    def _screened(self, postings: DataFrame) -> DataFrame:
        """Return tile assignments for nodes whose sketch is close to another in a sparse filter.

        An assignment places a ``node`` in tile ``part`` of a ``filter``, to be compared against
        the first ``n_met`` tiles.
        """
        other_postings = postings.toDF(*(f"other_{name}" for name in postings.columns))
        is_close = expr(
            "filter = other_filter AND node != other_node AND bit_count(high ^ other_high)"
            " + bit_count(low ^ other_low) <= radius"
        )
        candidates = postings.join(other_postings, is_close, "left_semi")
        return candidates.selectExpr("node", "filter", "0L AS part", "1L AS n_met")

    def _balls(self, postings: DataFrame, nodes: DataFrame) -> DataFrame:
        """Assign a ``ball`` to each ``node`` that is close to the first node of a dense filter."""
        centres = postings.groupBy("filter").agg(F.min("node").alias("ball"))
        candidates = join_many_to_one(
            postings, staged(centres, "centres"), ["filter"]
        ).select("node", "ball")
        candidates = staged(candidates.distinct(), "tried")
        vectors = nodes.select("node", "embedding")
        pairs = join_many_to_one(
            candidates, vectors.toDF("ball", "centre"), ["ball"]
        ).join(vectors, "node")
        cosine = arrow_udf(_paired_cosines, "double")("embedding", "centre")
        members = pairs.where(cosine > math.cos(math.acos(self.threshold) / 2) + 1e-9)
        return staged(members.groupBy("node").agg(F.min("ball").alias("ball")), "balls")

    def _tiled(self, postings: DataFrame, balls: DataFrame) -> DataFrame:
        """Assign tiles in dense filters, skipping comparisons within each filter's largest ball."""
        members = postings.select("node", "filter").join(balls, "node", "left")
        layouts = (
            members.groupBy("filter", "ball")
            .agg(count("*").alias("n"), count("ball").alias("n_inner"))
            .groupBy("filter")
            .agg(
                max_by("ball", "n_inner").alias("largest"),
                ceil(F.max("n_inner") / self.tile_size).alias("inner"),
                ceil((F.sum("n") - F.max("n_inner")) / self.tile_size).alias("outer"),
            )
        )
        inner = col("inner")
        outer = col("outer")
        node_hash = xxhash64("node")
        is_inner = col("ball") == col("largest")
        tile = when(is_inner, outer + pmod(node_hash, inner)).otherwise(
            pmod(node_hash, outer)
        )
        n_to_compare = when(is_inner, outer).otherwise(outer + inner)
        with_layout = join_many_to_one(
            members, staged(layouts, "layouts"), ["filter"], count_on=postings
        )
        return with_layout.where(n_to_compare > 0).select(
            "node", "filter", tile, n_to_compare
        )

    def _verify(
        self, assignments: DataFrame, nodes: DataFrame, balls: DataFrame
    ) -> DataFrame:
        """Verify candidate pairs, returning ``node``, ``n_links`` and a local ``root`` per cell."""
        by_node = assignments.groupBy("node").agg(
            sort_array(collect_list(struct("filter", "part", "n_met"))).alias("seats"),
            F.sum("n_met").alias("n_cells"),
        )
        vectors = nodes.select("node", "embedding", "copies")
        candidates = staged(
            by_node.join(vectors, "node").join(balls, "node", "left"), "filed"
        )
        n_components = (
            candidates.agg(F.sum(col("n_cells") * size("embedding"))).first()[0] or 0
        )
        n_shards = partition_count(candidates, n_components, _COMPONENTS_PER_SHARD)
        cells = (
            candidates.selectExpr("*", "posexplode(seats) AS (n, own)")
            .selectExpr("*", "explode(sequence(0, own.n_met - 1)) AS met")
            .selectExpr(
                "xxhash64(own.filter, least(own.part, met), greatest(own.part, met)) AS cell",
                "int(sign(own.part - met)) AS side",
                "slice(seats.filter, 1, n) AS earlier",
                "coalesce(ball, -1 - node) AS ball",
                *vectors.columns,
            )
        )
        verified = (
            cells.withColumn("shard", pmod("cell", n_shards))
            .groupBy("shard")
            .applyInArrow(
                lambda shard: _verify_cells(
                    to_single_batch(shard.sort_by("cell")), self.threshold
                ),
                "node long, n_links long, root long",
            )
        )
        return staged(verified, "verified")


def _pad_and_normalize(embeddings: pa.Array, dimension: int) -> np.ndarray:
    vectors = from_lists(embeddings)
    padded = np.zeros((len(embeddings), dimension))
    padded[np.arange(dimension) < vectors.lengths[:, None]] = vectors.items
    return normalize_rows(padded)


def _decode(
    batches: Iterable[pa.RecordBatch], configs: Mapping[int, _FilterConfig]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, 500_000):
        for group in split_by(batch, ["dimension"]):
            filters, centre, radius = configs[group["power"][0].as_py()]
            centred = normalize_rows(
                _pad_and_normalize(group["embedding"], len(centre)) - centre
            )
            rows, filter_ids = filters.decode(centred.astype(np.float32))
            filter_keys = (
                mix(filter_ids.view(np.uint64)).view(np.int64)
                ^ group["dimension"][0].as_py()
            )
            columns = [
                filter_keys,
                group["node"].take(rows),
                *filters.sketches(centred)[rows].T,
            ]
            yield pa.record_batch(
                [*columns, np.full(len(rows), radius)], list(_POSTING_COLUMNS)
            )


def _paired_cosines(left: pa.Array, right: pa.Array) -> pa.Array:
    def normalize(embeddings: pa.Array) -> np.ndarray:
        vectors = from_lists(embeddings)
        rows = vectors.row_of_item()
        values = vectors.items.astype(float)
        values /= np.maximum.reduceat(np.abs(values), vectors.offsets[:-1])[rows]
        return values / np.sqrt(sum_runs(values**2, vectors.lengths))[rows]

    return pa.array(
        sum_runs(normalize(left) * normalize(right), left.value_lengths().to_numpy())
    )


def _verify_cells(members: pa.RecordBatch, threshold: float) -> pa.Table:
    """Compare the two sides of each cell (a tile pair), or all members if it has only side 0."""
    columns = members.select(["node", "copies", "side", "ball"]).columns
    nodes, copies, sides, balls = (column.to_numpy() for column in columns)
    vectors = from_lists(members["embedding"])
    earlier_filters = from_lists(members["earlier"])
    n_links = np.zeros(len(nodes), np.int64)
    roots = nodes.copy()
    cell_starts = np.flatnonzero(is_run_start(members["cell"].to_numpy()))
    for rows in np.split(np.arange(len(nodes)), cell_starts[1:]):
        rows = rows[np.argsort(nodes[rows])]
        components = vectors.items[vectors.locate(rows)[0]]
        unit_vectors = normalize_rows(components.astype(float).reshape(len(rows), -1))
        left = np.flatnonzero(sides[rows] <= 0)
        right = np.flatnonzero(sides[rows] >= 0)
        is_match = unit_vectors[left] @ unit_vectors[right].T >= threshold
        is_match &= balls[rows[left], None] != balls[rows[right]]
        if is_match.any():
            adjacency = np.zeros((len(rows), len(rows)), bool)
            adjacency[np.ix_(left, right)] = is_match
            adjacency = (adjacency | adjacency.T) & ~_share_earlier_filter(
                earlier_filters, rows
            )
            n_links[rows] = adjacency @ copies[rows]
            roots[rows] = nodes[rows[_find_component_roots(adjacency)]]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _share_earlier_filter(earlier_filters: Ragged, rows: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``rows`` that share an earlier filter."""
    item_idx, lengths = earlier_filters.locate(rows)
    _, filter_idx, counts = np.unique(
        earlier_filters.items[item_idx], return_inverse=True, return_counts=True
    )
    columns = (np.cumsum(counts > 1) * (counts > 1))[filter_idx]
    incidence = np.zeros((len(rows), columns.max(initial=0) + 1), np.float32)
    incidence[np.repeat(np.arange(len(rows)), lengths), columns] = columns > 0
    return incidence @ incidence.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each row's connected component of a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.minimum(
            roots, np.where(adjacency, roots, len(adjacency)).min(axis=1)
        )
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _link_within_balls(balls: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count each node's links to the rest of its ball, using the ball's smallest node as root."""
    members = balls.join(nodes.select("node", "copies"), "node")
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("n"), F.min("node").alias("root")
    )
    joined = join_many_to_one(members, totals, ["ball"], count_on=balls)
    return joined.selectExpr("node", "n - copies AS n_links", "root")


def _summarize_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` (including exact duplicates) and ``component_id`` for each ``digest``."""
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    tree_edges = links.where("node != root").select("node", "root").distinct()
    with_roots = (
        nodes.join(degrees, "node", "left")
        .join(connected_components(tree_edges), "node", "left")
        .selectExpr(
            "digest",
            "least_id",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    with_roots = staged(with_roots, "placed")
    component_ids = with_roots.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    return join_many_to_one(with_roots, component_ids, ["root"]).select(
        "digest", "n_links", "component_id"
    )
