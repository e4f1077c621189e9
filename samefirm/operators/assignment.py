"""Assignment of pool records that match more than one anchor."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, pmod, struct, xxhash64

from samefirm.columns import ANCHOR, CANDIDATE, GROUP, PAIR, SCORE, SOURCE
from samefirm.functions.scores import round_score
from samefirm.operators.skew import join_many_to_one, top_n_per_group
from samefirm.workspace import checkpoint, materialize

# Approximate number of top-scoring unassigned pairs processed in one greedy pass.
PAIRS_PER_PASS = 500_000
_SAMPLES_PER_PASS = 100

_SLOT_KEY = [ANCHOR, SOURCE]


def select_best_anchor_per_record(matches: DataFrame) -> DataFrame:
    """Return each matched pool record with its best anchor, anchor count and runner-up score."""
    matches = checkpoint(matches.select(*PAIR, SCORE))
    top_two = top_n_per_group(
        matches, [CANDIDATE], [round_score().desc(), ANCHOR], 2, "place"
    )
    best_anchors = top_two.groupBy(CANDIDATE).agg(
        min_by(ANCHOR, "place").alias(ANCHOR),
        min_by(SCORE, "place").alias(SCORE),
        expr(f"max({SCORE}) FILTER (WHERE place = 2) AS runner_up_score"),
    )
    anchor_counts = matches.groupBy(CANDIDATE).agg(count("*").alias("n_anchors"))
    return best_anchors.join(anchor_counts, CANDIDATE).select(
        CANDIDATE, ANCHOR, SCORE, "n_anchors", "runner_up_score"
    )


def assign_one_to_one(
    matches: DataFrame, pairs_per_pass: int = PAIRS_PER_PASS
) -> DataFrame:
    """Assign pairs greedily by descending score, keeping those whose slot and record are both free.

    An anchor has one slot per pool source. Ties are broken by anchor id, then by candidate id.

    There are two kinds of pass, and both keep only pairs that a single sequential scan would keep.
    The default is a distributed pass that selects all mutual best pairs, which resolves most of
    the remaining pairs but converges slowly on long chains and large ties. In those cases, and for
    the last few pairs, a greedy pass scans a bounded batch of the top remaining pairs in order.
    """
    priority = struct((-round_score()).alias("rank"), *PAIR, SOURCE, SCORE).alias(
        "turn"
    )
    unassigned = materialize(matches.select(*PAIR, *GROUP, priority), "open-pairs")
    n_unassigned = unassigned.count()
    assigned = newly_assigned = checkpoint(_find_mutual_best_pairs(unassigned))
    while True:
        unassigned = materialize(
            _filter_unassigned_pairs(unassigned, newly_assigned), "open-pairs"
        )
        n_before = n_unassigned
        n_unassigned = unassigned.count()
        if n_unassigned == 0:
            return assigned
        if min(n_unassigned, n_before - n_unassigned) < pairs_per_pass:
            newly_assigned = checkpoint(_run_greedy_pass(unassigned, pairs_per_pass))
        else:
            newly_assigned = checkpoint(_find_mutual_best_pairs(unassigned))
        assigned = assigned.union(newly_assigned)


def _filter_unassigned_pairs(pairs: DataFrame, assigned: DataFrame) -> DataFrame:
    with_free_slot = join_many_to_one(
        pairs, assigned.select(*_SLOT_KEY), _SLOT_KEY, "left_anti"
    )
    assigned_ids = assigned.select(CANDIDATE)
    return join_many_to_one(
        with_free_slot, assigned_ids, [CANDIDATE], "left_anti", count_on=pairs
    )


def _find_mutual_best_pairs(pairs: DataFrame) -> DataFrame:
    best_per_slot, best_per_record = (
        pairs.groupBy(*key)
        .agg(F.min("turn").alias("turn"))
        .select("turn.*")
        .drop("rank")
        for key in (_SLOT_KEY, [CANDIDATE])
    )
    return best_per_slot.join(best_per_record, PAIR, "left_semi")


def _run_greedy_pass(pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Run greedy assignment on roughly the top ``n_pairs`` pairs, per country and source.

    The cutoff is estimated from a small sample to avoid a global sort.
    """
    stride = max(1, n_pairs // _SAMPLES_PER_PASS)
    samples = (
        pairs.where(pmod(xxhash64(*PAIR), stride) == 0)
        .select("turn")
        .orderBy("turn")
        .take(_SAMPLES_PER_PASS)
    )
    if len(samples) == _SAMPLES_PER_PASS:
        pairs = pairs.where(col("turn") <= struct(*map(lit, samples[-1].turn)))
    ordered = (
        pairs.repartition(*GROUP)
        .sortWithinPartitions("turn")
        .select("turn.*")
        .drop("rank")
    )
    return ordered.mapInArrow(_assign_greedily, ordered.schema)


def _assign_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    assigned = set()
    for batch in batches:
        anchors, records, sources = (
            batch[name].to_pylist() for name in (*PAIR, SOURCE)
        )
        mask = []
        for slot, record in zip(zip(anchors, sources), records):
            is_free = slot not in assigned and record not in assigned
            if is_free:
                assigned.update((slot, record))
            mask.append(is_free)
        yield batch.filter(pa.array(mask, pa.bool_()))
