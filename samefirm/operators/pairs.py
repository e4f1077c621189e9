"""Convert pairs between per-anchor id lists and long format, and join them to their records."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode_outer,
    expr,
    flatten,
    lit,
    spark_partition_id,
    zeroifnull,
)

from samefirm.columns import (
    ADDED_LIST,
    ANCHOR,
    CANDIDATE,
    CANDIDATE_LIST,
    COUNTRY,
    ID,
    MATCH_LIST,
    PAIR,
    REMOVED_LIST,
    SOURCE,
)
from samefirm.functions.id_lists import collect_sorted_ids, split_ids
from samefirm.operators.corpus import Corpus
from samefirm.operators.skew import (
    ROWS_PER_SALT,
    find_hot_keys,
    join_many_to_one,
    repartition_if_small,
)
from samefirm.workspace import checkpoint

# Maps each id-list column to the column that holds its length.
LIST_SIZE_COLUMNS = {
    CANDIDATE_LIST: "n_candidates",
    MATCH_LIST: "n_matches",
    ADDED_LIST: "n_added",
    REMOVED_LIST: "n_removed",
}


def explode_lists(id_lists: DataFrame, list_col: str) -> DataFrame:
    """Explode id lists to one row per id, keeping duplicates. An empty list yields a null id."""
    return id_lists.select(ANCHOR, explode_outer(split_ids(list_col)).alias(CANDIDATE))


def extract_distinct_pairs(
    id_lists: DataFrame, list_col: str = CANDIDATE_LIST
) -> DataFrame:
    """Return the pairs in an id-list table, deduplicated across all rows."""
    return repartition_if_small(
        explode_lists(id_lists, list_col).dropna(), *PAIR
    ).distinct()


def collect_lists_per_anchor(
    anchors: DataFrame,
    pair_sets: Mapping[str, DataFrame],
    ids_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return one row per anchor with its country and a sorted id list for each pair set.

    ``pair_sets`` maps a list column in ``LIST_SIZE_COLUMNS`` to distinct, checkpointed pairs. Each
    list is a single cell, so this format is only used for final outputs. Lists longer than about
    ``ids_per_task`` ids are sorted and concatenated in parallel chunks, which are then merged.
    """
    return collect_lists_with_skew(
        anchors, pair_sets, find_skewed_anchors(pair_sets, ids_per_task)
    )


def find_skewed_anchors(
    pair_sets: Mapping[str, DataFrame], threshold: int
) -> DataFrame | None:
    """Run :func:`find_hot_keys` on the anchor ids of all pair sets combined."""
    all_pairs = reduce(
        DataFrame.union, (pairs.select(ANCHOR) for pairs in pair_sets.values())
    )
    return find_hot_keys(all_pairs, [ANCHOR], threshold)


def collect_lists_with_skew(
    anchors: DataFrame,
    pair_sets: Mapping[str, DataFrame],
    skewed_anchors: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`collect_lists_per_anchor`, but with precomputed ``skewed_anchors``, if any."""
    combined = anchors.selectExpr(f"{ID} AS {ANCHOR}", COUNTRY)
    aggregates = [F.max(COUNTRY).alias(COUNTRY)]
    for list_col, pairs in pair_sets.items():
        chunks = build_list_chunks(pairs, skewed_anchors).toDF(
            ANCHOR, list_col, LIST_SIZE_COLUMNS[list_col]
        )
        combined = combined.unionByName(chunks, allowMissingColumns=True)
        aggregates += [
            array_join(flatten(collect_sorted_ids(list_col)), ",").alias(list_col),
            zeroifnull(F.sum(LIST_SIZE_COLUMNS[list_col])).alias(
                LIST_SIZE_COLUMNS[list_col]
            ),
        ]
    return combined.groupBy(ANCHOR).agg(*aggregates)


def build_list_chunks(pairs: DataFrame, skewed_anchors: DataFrame | None) -> DataFrame:
    """Return each anchor's id list as chunks that sort in list order, with their id counts.

    A chunk (``piece``) is normally a single-id array. For ``skewed_anchors`` it holds the first id
    of a range partition, followed by the remaining ids as one comma-separated string.
    """
    single_id_cols = [ANCHOR, array(CANDIDATE).alias("piece"), lit(1).alias("n_ids")]
    if skewed_anchors is None:
        return pairs.select(*single_id_cols)
    id_ranges = (
        pairs.select(*PAIR)
        .join(skewed_anchors, ANCHOR, "left_semi")
        .repartitionByRange(*PAIR)
        .withColumn("range", spark_partition_id())
        .groupBy(ANCHOR, "range")
        .agg(collect_sorted_ids(CANDIDATE).alias("ids"))
    )
    tail_sql = "nullif(array_join(slice(ids, 2, size(ids)), ','), '')"
    skewed_chunks = id_ranges.selectExpr(
        ANCHOR, f"array(ids[0], {tail_sql})", "size(ids)"
    )
    return (
        pairs.join(skewed_anchors, ANCHOR, "left_anti")
        .select(*single_id_cols)
        .union(skewed_chunks)
    )


def to_long_format(anchors: DataFrame, pairs: DataFrame, list_col: str) -> DataFrame:
    """Return an id-list table with one id per row, which keeps cell sizes bounded.

    Readers merge an anchor's rows. An anchor with no pairs gets one row with an empty string.
    """
    paired = pairs.select(col(ANCHOR).alias(ID)).distinct()
    unpaired = anchors.join(paired, ID, "left_anti").select(ID, lit(""))
    return pairs.selectExpr(ANCHOR, f"{CANDIDATE} AS {list_col}").union(unpaired)


def attach_records(
    pairs: DataFrame, corpus: Corpus, fields: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add ``fields`` of the anchor as ``s1_<field>`` and of the candidate as ``cand_<field>``.

    A business chain can put one record in a large share of all pairs, so both joins are salted
    when skewed.
    """

    def select_prefixed(records: DataFrame, join_key: str, prefix: str) -> DataFrame:
        renamed = (f"{field} AS {prefix}_{field}" for field in fields)
        return records.selectExpr(f"{ID} AS {join_key}", *renamed)

    anchors = select_prefixed(corpus.anchors, ANCHOR, "s1")
    pool = select_prefixed(corpus.pool, CANDIDATE, "cand")
    with_anchor = join_many_to_one(pairs, anchors, [ANCHOR], how)
    return join_many_to_one(with_anchor, pool, [CANDIDATE], how, count_on=pairs)


def build_pairs(
    candidate_lists: DataFrame, corpus: Corpus, fields: Sequence[str]
) -> DataFrame:
    """Return the pairs in a candidate file with both records' fields (null for unknown ids).

    A pair is ``usable`` if both records exist and have the same country.
    """
    pairs = checkpoint(extract_distinct_pairs(candidate_lists))
    is_usable = expr(f"coalesce(s1_{COUNTRY} = cand_{COUNTRY}, false)")
    return attach_records(pairs, corpus, [*fields, COUNTRY], "left").withColumn(
        "usable", is_usable
    )


def extract_usable_pairs(
    id_lists: DataFrame, corpus: Corpus, list_col: str = CANDIDATE_LIST
) -> DataFrame:
    """Return the scorable pairs in an id-list table, with their country and pool source."""
    candidate_lists = id_lists.withColumnRenamed(list_col, CANDIDATE_LIST)
    usable_pairs = build_pairs(candidate_lists, corpus, [SOURCE]).where("usable")
    return checkpoint(
        usable_pairs.selectExpr(
            *PAIR, f"cand_{COUNTRY} AS {COUNTRY}", f"cand_{SOURCE} AS {SOURCE}"
        )
    )
