"""Jobs that incrementally update a stored pool, its key-based candidate pairs and its matches.

Each update computes the target state, diffs it against the stored state, and merges the delta in
one commit. Updates are therefore idempotent, whether or not the previous run finished.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, expr, lit, struct, to_json, xxhash64

from samefirm.columns import (
    ADDED_LIST,
    ANCHOR,
    CANDIDATE,
    COUNTRY,
    ID,
    MATCH_LIST,
    NORMALIZED_FIELDS,
    PAIR,
    REMOVED_LIST,
)
from samefirm.operators import changes as pool_changes
from samefirm.operators.blocking import filter_anchors_by_shared_keys, key_pairs
from samefirm.operators.corpus import Corpus
from samefirm.operators.pairs import (
    extract_distinct_pairs,
    collect_lists_per_anchor,
    to_long_format,
)
from samefirm.operators.records import normalize_records
from samefirm.operators.resolver import Resolution, Resolver
from samefirm.operators.skew import join_many_to_one
from samefirm.sources.inputs import Input, load, load_pool
from samefirm.sources.keyed_table import KeyedTable
from samefirm.workspace import checkpoint, materialize


def pool_table(spark: SparkSession, pool_dir: str) -> KeyedTable:
    """Return the table of pool record states, including deleted records."""
    return KeyedTable(spark, f"{pool_dir}/records", [ID])


def quarantine_table(spark: SparkSession, pool_dir: str) -> KeyedTable:
    """Return the table of invalid pool changes and their rejection reasons."""
    return KeyedTable(spark, f"{pool_dir}/quarantine", ["change_id"])


def key_pair_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of pairs that share a name key."""
    return KeyedTable(spark, path, PAIR)


def match_table(spark: SparkSession, results_dir: str) -> KeyedTable:
    """Return the table of all anchors and their match lists."""
    return KeyedTable(spark, f"{results_dir}/matches", [ANCHOR])


def last_changes_table(spark: SparkSession, results_dir: str) -> KeyedTable:
    """Return the consumer-facing table of per-anchor changes from the last non-empty update."""
    return KeyedTable(spark, f"{results_dir}/last_changes", [ANCHOR])


def store_pool(
    spark: SparkSession, source2: Input, source3: Input, pool_dir: str
) -> None:
    """Initialize a stored pool from the two raw pool sources."""
    records = load_pool(spark, source2, source3)
    pool_table(spark, pool_dir).replace(pool_changes.build_initial_states(records))


def merge_pool_changes(spark: SparkSession, changes: Input, pool_dir: str) -> DataFrame:
    """Merge inserts, updates and deletes into the stored pool, and quarantine invalid changes.

    Returns the states of the records referenced by the changes, for :func:`refresh_key_pairs`.
    """
    changes = pool_changes.cast_changes(
        load(spark, changes, pool_changes.CHANGE_COLUMNS)
    )
    pool = pool_table(spark, pool_dir)
    old_states = pool.read()
    quarantine_table(spark, pool_dir).merge(
        pool_changes.find_invalid_changes(changes).distinct()
    )
    states = checkpoint(pool_changes.get_latest_states(changes))
    pool.merge(pool_changes.filter_newer_states(states, old_states))
    return pool.read().join(states, ID, "left_semi")


def read_pool(spark: SparkSession, pool_dir: str) -> DataFrame:
    """Read the active records of the stored pool, each with its last applied change."""
    return pool_changes.get_active_records(pool_table(spark, pool_dir).read())


def store_key_pairs(corpus: Corpus, table: KeyedTable) -> None:
    """Store all pairs of the corpus that share a name key."""
    table.replace(key_pairs(corpus).select(*PAIR).distinct())


def refresh_key_pairs(
    anchors: DataFrame, states: DataFrame, table: KeyedTable
) -> DataFrame:
    """Incrementally update the stored key pairs from the ``states`` of changed records.

    Blocking is rerun only for those records. Returns the pairs that were ``added`` or ``removed``.
    """
    states = checkpoint(states)
    changed_records = checkpoint(
        normalize_records(pool_changes.get_active_records(states))
    )
    corpus = Corpus(
        filter_anchors_by_shared_keys(anchors, changed_records), changed_records
    )
    new_pairs = key_pairs(corpus).selectExpr(*PAIR, "true AS is_now")
    changed_ids = states.select(col(ID).alias(CANDIDATE))
    old_pairs = (
        table.read()
        .join(changed_ids, CANDIDATE, "left_semi")
        .selectExpr(*PAIR, "false")
    )
    delta_expr = "CASE WHEN every(is_now) THEN 'added' WHEN NOT any(is_now) THEN 'removed' END AS delta"
    diff = checkpoint(
        new_pairs.union(old_pairs).groupBy(*PAIR).agg(expr(delta_expr)).dropna()
    )
    added = diff.where("delta = 'added'").select(*PAIR)
    table.merge(added, removed=diff.where("delta = 'removed'"))
    return diff


def update_matches(
    corpus: Corpus,
    results_dir: str,
    resolver: Resolver = Resolver(),
    as_pairs: bool = False,
) -> DataFrame:
    """Update the stored matches to reflect the current records in ``corpus``.

    A changed record shifts the n-gram weights of its whole country, and so can affect any score
    there. A fingerprint of each country's records and the settings is therefore stored with the
    matches, and only countries whose fingerprint changed are resolved again (all, on the first run).

    Returns the anchors that are new or whose matches changed, with the added and removed ids.
    With ``as_pairs``, both the returned and the stored rows hold one id each instead of lists.
    """
    spark = corpus.anchors.sparkSession
    matches = match_table(spark, results_dir)
    fingerprints = KeyedTable(spark, f"{results_dir}/fingerprints", [COUNTRY])
    matches.create_if_missing(f"{ANCHOR} string, {MATCH_LIST} string")

    current = stale = checkpoint(
        _compute_country_fingerprints(corpus, resolver.settings())
    )
    if fingerprints.exists():
        stale = current.subtract(fingerprints.read())
        # Invalidate stale fingerprints first, so no affected country looks up to date mid-merge.
        fingerprints.replace(current.intersect(fingerprints.read()))
    old_matches = matches.read()
    anchors, pair_sets = _find_changed_anchors(
        old_matches, resolver.resolve(corpus.within(stale))
    )
    if as_pairs:
        upserts = to_long_format(anchors, pair_sets.pop(MATCH_LIST), MATCH_LIST)
        deltas = (pairs.toDF(ANCHOR, column) for column, pairs in pair_sets.items())
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        diff = reduce(union_by_name, deltas, upserts).fillna("")
    else:
        diff = checkpoint(
            collect_lists_per_anchor(anchors, pair_sets).select(ANCHOR, *pair_sets)
        )
        upserts = diff.select(ANCHOR, MATCH_LIST)
    if not anchors.isEmpty():
        last_changes_table(spark, results_dir).replace(diff)
    deletes = old_matches.join(
        corpus.anchors.select(col(ID).alias(ANCHOR)), ANCHOR, "left_anti"
    )
    matches.merge(upserts, removed=deletes)
    fingerprints.replace(current)
    return diff


def _compute_country_fingerprints(corpus: Corpus, settings: str) -> DataFrame:
    record_json = to_json(struct(ID, *NORMALIZED_FIELDS))
    digest = xxhash64(xxhash64(lit(settings)), record_json).alias("digest")
    records = corpus.anchors.select(COUNTRY, digest).union(
        corpus.pool.select(COUNTRY, digest)
    )
    return records.groupBy(COUNTRY).agg(bit_xor("digest").alias("fingerprint"))


def _find_changed_anchors(
    old_matches: DataFrame, resolution: Resolution
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the new or changed resolved anchors, and their matched, added and removed pairs."""
    resolved = resolution.anchors.select(col(ID).alias(ANCHOR), COUNTRY)
    old_pairs = extract_distinct_pairs(
        old_matches.join(resolved, ANCHOR, "left_semi"), MATCH_LIST
    )
    pairs = checkpoint(
        resolution.matches.select(*PAIR, lit(True).alias("is_now"))
        .join(old_pairs.withColumn("was_before", lit(True)), PAIR, "full")
        .fillna(False)
    )
    new_ids = resolved.join(
        old_matches.select(ANCHOR).distinct(), ANCHOR, "left_anti"
    ).select(ANCHOR)
    changed_ids = (
        pairs.where("is_now != was_before").select(ANCHOR).union(new_ids).distinct()
    )
    anchors = materialize(
        resolved.join(changed_ids, ANCHOR, "left_semi"), "changed-anchors"
    )
    pairs = checkpoint(
        join_many_to_one(pairs, anchors.select(ANCHOR), [ANCHOR], "left_semi")
    )
    predicates = {
        MATCH_LIST: "is_now",
        ADDED_LIST: "NOT was_before",
        REMOVED_LIST: "NOT is_now",
    }
    pair_sets = {
        column: pairs.where(predicate).select(*PAIR)
        for column, predicate in predicates.items()
    }
    return anchors.withColumnRenamed(ANCHOR, ID), pair_sets
