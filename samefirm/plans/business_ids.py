"""Job that keeps the business ids of a stored, deduplicated pool stable as the pool changes.

An update commits the pool first, then the consumer-facing tables, and the crosswalk last. A rerun
before the crosswalk commit recomputes the same result, and a rerun after it is a no-op. Updates are
therefore idempotent and safe to retry after an interruption.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from samefirm.columns import ID
from samefirm.operators.clusters import find_duplicate_groups
from samefirm.operators.records import normalize_records
from samefirm.operators.succession import (
    BUSINESS_ID,
    KEPT,
    NEW,
    OLD,
    reconcile_business_ids,
)
from samefirm.plans.maintenance import merge_pool_changes, read_pool
from samefirm.sources.inputs import Input
from samefirm.sources.keyed_table import KeyedTable
from samefirm.workspace import materialize

log = logging.getLogger(__name__)


def crosswalk_table(spark: SparkSession, ids_dir: str) -> KeyedTable:
    """Return the table that maps each pool record to its ``business_id``."""
    return KeyedTable(spark, f"{ids_dir}/crosswalk", [ID])


def retired_table(spark: SparkSession, ids_dir: str) -> KeyedTable:
    """Return the table of retired ids, with the successor at the time (or null) and ``run_label``."""
    return KeyedTable(spark, f"{ids_dir}/retired", [BUSINESS_ID])


def last_moves_table(spark: SparkSession, ids_dir: str) -> KeyedTable:
    """Return the consumer-facing table of records whose id changed in the last non-empty update."""
    return KeyedTable(spark, f"{ids_dir}/last_moves", [ID])


def assign_business_ids(spark: SparkSession, pool_dir: str, ids_dir: str) -> None:
    """Initialize a stored pool's crosswalk, identifying each duplicate group by its smallest id."""
    groups = _compute_duplicate_groups(spark, pool_dir).select(
        ID, col("group_id").alias(BUSINESS_ID)
    )
    schema = f"{BUSINESS_ID} string, heir_business_id string, run_label string"
    retired_table(spark, ids_dir).create_if_missing(schema)
    crosswalk_table(spark, ids_dir).replace(groups)


def update_business_ids(
    spark: SparkSession, pool_dir: str, ids_dir: str, changes: Input, run_label: str
) -> DataFrame:
    """Merge ``changes`` into the pool, recompute its duplicate groups and update the crosswalk.

    New businesses get ids prefixed with ``run_label``. Ids are never reused: if a new id collides
    with a current or retired one, the update fails and must be rerun with a different label.

    Returns every record of the old or new pool with its old and new business ids and ``status``.
    """
    crosswalk = crosswalk_table(spark, ids_dir)
    retired = retired_table(spark, ids_dir)
    old_crosswalk = crosswalk.read()
    merge_pool_changes(spark, changes, pool_dir)
    reconciled = reconcile_business_ids(
        old_crosswalk, _compute_duplicate_groups(spark, pool_dir), run_label
    )
    used_ids = (
        old_crosswalk.select(BUSINESS_ID)
        .union(retired.read().select(BUSINESS_ID))
        .distinct()
    )
    if collision := reconciled.issued.join(used_ids, BUSINESS_ID, "left_semi").first():
        raise ValueError(
            f"the business id {collision[0]} has been in use; choose another run label"
        )

    records = materialize(reconciled.records, "business-ids")
    changed_records = records.where(col("status") != KEPT)
    if not changed_records.isEmpty():
        last_moves_table(spark, ids_dir).replace(changed_records)
        retired.merge(reconciled.retired.withColumn("run_label", lit(run_label)))
        updates = changed_records.select(ID, col(NEW).alias(BUSINESS_ID))
        crosswalk.merge(
            updates.dropna(), removed=updates.where(col(BUSINESS_ID).isNull())
        )
        log.info("run %r has updated the business ids in %s", run_label, ids_dir)
    return records.select(ID, OLD, NEW, "status")


def _compute_duplicate_groups(spark: SparkSession, pool_dir: str) -> DataFrame:
    return find_duplicate_groups(normalize_records(read_pool(spark, pool_dir)))
