"""Connected-component clustering: assign a shared id to transitively linked records."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from samefirm.columns import ANCHOR_SOURCE, COUNTRY, ID, PAIR, SOURCE
from samefirm.operators.corpus import Corpus
from samefirm.operators.skew import join_many_to_one
from samefirm.workspace import checkpoint, materialize

# Pool records are duplicates if they match on at least one name field and one location field.
DUPLICATE_NAME_FIELDS = ("sorted_key", "phonetic_key")
DUPLICATE_PLACE_FIELDS = ("addr_norm", "postal_code")


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a ``root`` that identifies its component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration relabels every
    node with the minimum of its neighbourhood and merges nodes with the same label. The graph
    shrinks by a constant factor each time and completed components drop out, so the iteration
    count is logarithmic even on a long chain, and later iterations are very cheap. The neighbours
    of a high-degree node are reduced by partial aggregation and are never collected.
    """
    edges = materialize(links.toDF("a", "b"), "edges")
    label_maps = []
    while not label_maps or not edges.isEmpty():
        label_maps.append(checkpoint(_find_min_neighbours(edges, seed=len(label_maps))))
        edges = materialize(_contract_edges(edges, label_maps[-1]), "edges")

    roots = label_maps.pop()
    for labels in reversed(label_maps):
        resolved = join_many_to_one(
            labels, roots.toDF("root", "final"), ["root"], "left"
        )
        roots = checkpoint(resolved.selectExpr("node", "coalesce(final, root) AS root"))
    return roots


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, ordered by a seeded hash.

    Seed 0 orders by id. Hubs have the smallest ids in the graphs built here, so stars collapse.
    """
    sort_key = f"xxhash64(other, {seed})" if seed else "0"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        .selectExpr("node", "explode(array(a, b)) AS other")
        .groupBy("node")
        .agg(expr(f"min(struct({sort_key}, other)).other AS root"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    a_labelled = join_many_to_one(edges, labels.toDF("a", "x"), ["a"])
    relabelled = join_many_to_one(
        a_labelled, labels.toDF("b", "y"), ["b"], count_on=edges
    ).where("x != y")
    return relabelled.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()


def assign_clusters(records: DataFrame, links: DataFrame) -> DataFrame:
    """Return each record's cluster id (the smallest member id), cluster size and anchor count.

    A record without links forms a singleton cluster.
    """
    members = checkpoint(
        records.join(
            connected_components(links).toDF(ID, "root"), ID, "left"
        ).selectExpr(ID, SOURCE, f"coalesce(root, {ID}) AS root")
    )
    clusters = members.groupBy("root").agg(
        F.min(ID).alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col(SOURCE) == ANCHOR_SOURCE).alias("n_anchors"),
    )
    return join_many_to_one(members.drop(SOURCE), clusters, ["root"]).drop("root")


def cluster_entities(matches: DataFrame, corpus: Corpus) -> DataFrame:
    """Cluster all records by their matches. Multiple anchors in a cluster suggest a false match."""
    return assign_clusters(
        corpus.anchors.unionByName(corpus.pool), matches.select(*PAIR)
    )


def find_duplicate_groups(pool: DataFrame) -> DataFrame:
    """Group normalized records that match on country, a name key and a location field.

    Each record is linked only to the smallest id in its block, so the number of edges is linear
    in the block size rather than quadratic.
    """
    fields = [*DUPLICATE_NAME_FIELDS, *DUPLICATE_PLACE_FIELDS]
    pool = materialize(pool.select(ID, SOURCE, COUNTRY, *fields), "pool")
    field_pairs = product(DUPLICATE_NAME_FIELDS, DUPLICATE_PLACE_FIELDS)
    key_structs = ", ".join(
        f"struct({i} AS kind, {name} AS name, {place} AS place)"
        for i, (name, place) in enumerate(field_pairs)
    )
    block_key = ["place", "name", "kind", COUNTRY]
    keyed = pool.selectExpr(ID, COUNTRY, f"inline(array({key_structs}))")
    members = keyed.where("name != '' AND place != ''")
    hubs = (
        members.groupBy(*block_key)
        .agg(F.min(ID).alias("hub"), count("*").alias("size"))
        .where("size > 1")
    )
    links = (
        join_many_to_one(members, hubs, block_key)
        .select("hub", ID)
        .where(f"hub != {ID}")
        .distinct()
    )
    return assign_clusters(pool, links).selectExpr(
        ID, "cluster_id AS group_id", "cluster_size AS group_size"
    )
