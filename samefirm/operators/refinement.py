"""Refine nearest-neighbour lists by checking neighbours of neighbours, as in NN-Descent.

Two anchors that are close to the same pool records are *peers*. A neighbour found for one of them
but missed for the other is likely to be close to both (Dong, Charikar and Li, 2011). Peers are
found through both pool sources, so a clean source improves results for a noisy one.

Each pool record contributes only its closest few anchors as peers, and each anchor expands only
its top few peers. This bounds the work per anchor, even if one record neighbours every anchor.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, expr, inline, struct

from samefirm.columns import ANCHOR, CANDIDATE, GROUP, PAIR
from samefirm.functions.scores import round_score
from samefirm.operators.corpus import Corpus
from samefirm.operators.features import COSINE, compare_pairs
from samefirm.operators.neighbours import TOP_K, rank_neighbours
from samefirm.operators.skew import join_many_to_one, top_n_per_group
from samefirm.workspace import materialize

MAX_PEERS = 4
# Minimum cosine similarity for a neighbour to count as close.
MIN_CLOSE_COSINE = 0.5

# Affinities are scaled to integers so that their sum does not depend on row order.
_AFFINITY_SCALE = 1_000_000


def refine_neighbours(
    neighbours: DataFrame,
    corpus: Corpus,
    top_k: int = TOP_K,
    close: float = MIN_CLOSE_COSINE,
    n_peers: int = MAX_PEERS,
) -> DataFrame:
    """Merge stored neighbours with one round of :func:`propose_peer_candidates`; keep ``top_k``.

    All cosine similarities are exact, so no list gets worse and exact lists are unchanged. An
    anchor with no close neighbour has no peers and gets no new candidates.
    """
    proposals = materialize(
        propose_peer_candidates(neighbours, close, n_peers), "proposals"
    )
    scored = compare_pairs(proposals, corpus, [COSINE]).withColumnRenamed(
        COSINE, "cosine"
    )
    return rank_neighbours(neighbours.select(*scored.columns).union(scored), top_k)


def propose_peer_candidates(
    neighbours: DataFrame, close: float = MIN_CLOSE_COSINE, n_peers: int = MAX_PEERS
) -> DataFrame:
    """Pair each anchor with its top peers' close neighbours and return the distinct new pairs."""
    if n_peers < 1:
        raise ValueError(f"n_peers must be positive, got {n_peers}")
    close_pairs = neighbours.where(round_score("cosine") >= close).select(
        *PAIR, *GROUP, "cosine"
    )
    records_agg = collect_list(struct(CANDIDATE, *GROUP)).alias("records")
    neighbours_by_peer = close_pairs.groupBy(col(ANCHOR).alias("peer")).agg(records_agg)
    proposals = join_many_to_one(
        materialize(_find_top_peers(close_pairs, n_peers), "peers"),
        neighbours_by_peer,
        ["peer"],
    )
    return (
        proposals.select(ANCHOR, inline("records"))
        .join(neighbours, PAIR, "left_anti")
        .distinct()
    )


def _find_top_peers(close_pairs: DataFrame, n_peers: int) -> DataFrame:
    """Return each anchor's top peers by affinity (``tie``), the sum of their cosine products."""
    order_by = [round_score("cosine").desc(), ANCHOR]
    closest_anchors = top_n_per_group(
        close_pairs, [CANDIDATE], order_by, n_peers + 1, "place"
    )
    peer_struct = struct(col(ANCHOR).alias("peer"), col("cosine").alias("peer_cosine"))
    peers_by_candidate = closest_anchors.groupBy(CANDIDATE).agg(
        collect_list(peer_struct).alias("peers")
    )
    affinities = (
        join_many_to_one(close_pairs, peers_by_candidate, [CANDIDATE])
        .select(ANCHOR, "cosine", inline("peers"))
        .where(col("peer") != col(ANCHOR))
        .repartition(ANCHOR)
        .groupBy(ANCHOR, "peer")
        .agg(
            expr(f"sum(bigint(rint({_AFFINITY_SCALE} * cosine * peer_cosine))) AS tie")
        )
    )
    top_peers = top_n_per_group(
        affinities, [ANCHOR], [desc("tie"), "peer"], n_peers, "place"
    )
    return top_peers.select(ANCHOR, "peer")
