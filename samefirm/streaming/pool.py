"""Streaming jobs that consume the change feed to keep the pool and its matches up to date.

Both aggregate the feed to the latest state of each record. Each batch emits the latest state of
every record it touches, regardless of earlier batches, so merges handle out-of-order changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from samefirm.columns import ANCHOR, CANDIDATE, COUNTRY, ID, PAIR, SCORE, SOURCE
from samefirm.operators.blocking import filter_anchors_by_shared_keys, key_pairs
from samefirm.operators.changes import (
    build_initial_states,
    get_latest_states,
    get_active_records,
)
from samefirm.operators.corpus import Corpus
from samefirm.operators.records import normalize_records
from samefirm.operators.resolver import Resolver
from samefirm.sources.keyed_table import KeyedTable
from samefirm.streaming.feeds import for_each_batch
from samefirm.workspace import checkpoint

_MATCH_SCHEMA = f"{ANCHOR} string, {CANDIDATE} string, change_id bigint, {SCORE} double"


def normalized_pool_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`maintain_pool`."""
    return KeyedTable(spark, path, [ID])


def current_match_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`maintain_matches`.

    It is keyed by candidate id, so all matches of a record are replaced together.
    """
    return KeyedTable(spark, path, [CANDIDATE])


def maintain_pool(
    changes: DataFrame,
    initial_records: DataFrame,
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a normalized pool and its blocking keys, seeded from ``initial_records`` if new."""
    table = normalized_pool_table(changes.sparkSession, path)
    if not table.exists():
        table.replace(
            normalize_records(get_active_records(build_initial_states(initial_records)))
        )

    def merge_batch(states: DataFrame) -> None:
        states = checkpoint(states)
        table.merge(get_active_records(states), states.where("is_deleted"))

    return for_each_batch(
        normalize_records(get_latest_states(changes)), merge_batch, path, interval
    )


def maintain_matches(
    changes: DataFrame,
    corpus: Corpus,
    path: str,
    resolver: Resolver = Resolver(),
    interval: str | None = None,
) -> StreamingQuery:
    """Match changed records to the anchors, retracting the matches of their earlier versions.

    Candidates come only from the name blocking keys, and n-gram weights stay fixed to the corpus's
    pool, so a record's matches are independent of other changes.
    """
    table = current_match_table(changes.sparkSession, path)
    table.create_if_missing(_MATCH_SCHEMA)
    model = corpus.model

    def merge_batch(states: DataFrame) -> None:
        states = checkpoint(states)
        records = get_active_records(states)
        batch_corpus = Corpus(
            filter_anchors_by_shared_keys(corpus.anchors, records), records, model
        )
        candidates = checkpoint(
            key_pairs(batch_corpus).select(*PAIR, COUNTRY, SOURCE).distinct()
        )
        changed_keys = states.selectExpr(
            f"{ID} AS {CANDIDATE}", "last_change_id AS change_id"
        )
        matches = resolver.resolve(batch_corpus, candidates).matches.join(
            changed_keys, CANDIDATE
        )
        table.merge(matches.select(*PAIR, "change_id", SCORE), changed_keys)

    normalized = normalize_records(get_latest_states(changes), sounds=resolver.sounds)
    return for_each_batch(normalized, merge_batch, path, interval)
