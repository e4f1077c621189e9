"""Change data capture for pool records. Changes may be late, out of order or duplicated.

A record's *state* is its raw fields plus the change that set them. Deleted records are kept as
tombstones so that an older, late-arriving upsert cannot restore them. Validation and
:func:`get_latest_states` support both streaming and batch DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, substring_index

from samefirm.columns import ID, POOL_SOURCES, RAW_FIELDS, SOURCE
from samefirm.operators.records import normalize_records

CHANGE_TYPES = {
    "change_id": "bigint",
    ID: "string",
    "change_kind": "string",
    **dict.fromkeys(RAW_FIELDS, "string"),
    "changed_at": "timestamp",
    "received_at": "timestamp",
}
CHANGE_COLUMNS = list(CHANGE_TYPES)
CHANGE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CHANGE_TYPES.items())

UPSERT = "upsert"
DELETE = "delete"


def source_from_id() -> Column:
    """Extract the source from the record id's prefix."""
    return substring_index(ID, "-", 1)


def _rejection_reason() -> Column:
    return expr(
        f"""CASE WHEN ({ID} RLIKE '^({"|".join(POOL_SOURCES)})-') IS NOT TRUE THEN 'bad_id'
                 WHEN (change_kind IN ('{UPSERT}', '{DELETE}')) IS NOT TRUE THEN 'bad_kind'
                 WHEN changed_at IS NULL THEN 'no_time' END"""
    )


def cast_changes(changes: DataFrame) -> DataFrame:
    """Cast columns, possibly read as strings, to ``CHANGE_TYPES``. Malformed values become null."""
    return changes.select(
        *(col(name).try_cast(dtype) for name, dtype in CHANGE_TYPES.items())
    )


def valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that have a pool id, a known change kind and a timestamp."""
    return changes.where(_rejection_reason().isNull())


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, each with its rejection ``reason``."""
    return changes.withColumn("reason", _rejection_reason()).where("reason IS NOT NULL")


def build_initial_states(records: DataFrame) -> DataFrame:
    """Build the initial state of each record, before any change is applied."""
    return records.selectExpr(
        "*",
        "bigint(NULL) AS last_change_id",
        "timestamp(NULL) AS changed_at",
        "false AS is_deleted",
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each record's state from its latest valid change, breaking ties by highest change id.

    Aggregating instead of ranking reduces a frequently updated record's changes before the
    shuffle, and lets a streaming query keep only one change per record in state.
    """
    latest = F.max(struct("changed_at", "change_id", "change_kind", *RAW_FIELDS)).alias(
        "latest"
    )
    return (
        valid_changes(changes)
        .groupBy(ID)
        .agg(latest)
        .withColumn(SOURCE, source_from_id())
        .selectExpr(
            ID,
            SOURCE,
            *(f"coalesce(latest.{field}, '') AS {field}" for field in RAW_FIELDS),
            "latest.change_id AS last_change_id",
            "latest.changed_at AS changed_at",
            f"latest.change_kind = '{DELETE}' AS is_deleted",
        )
    )


def filter_newer_states(states: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return the ``states`` that have no stored version or are strictly newer than it."""
    version = struct("changed_at", "last_change_id")
    stored_versions = stored_states.where("last_change_id IS NOT NULL").select(
        ID, version.alias("held")
    )
    is_newer = col("held").isNull() | (version > col("held"))
    return states.join(stored_versions, ID, "left").where(is_newer).drop("held")


def get_active_records(states: DataFrame) -> DataFrame:
    """Return the records that have not been deleted, each with its ``last_change_id``."""
    return states.where("NOT is_deleted").drop("is_deleted", "changed_at")


def apply_pool_changes(pool: DataFrame, states: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``states`` to a normalized pool."""
    upserts = normalize_records(get_active_records(states)).select(*pool.columns)
    return upserts.unionByName(pool.join(states, ID, "left_anti"))
