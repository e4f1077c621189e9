"""Streaming jobs that normalize and monitor the pool change feed.

Redelivered changes must be deduplicated however late they arrive, and late data must never be
dropped. There is therefore no watermark, and the state holds one key for every change id seen.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from samefirm.columns import (
    COUNTRY,
    ID,
    NORMALIZED_FIELDS,
    RAW_FIELDS,
    SOURCE,
    UNKNOWN_COUNTRY,
)
from samefirm.operators.changes import (
    DELETE,
    UPSERT,
    find_invalid_changes,
    source_from_id,
    valid_changes,
)
from samefirm.operators.records import normalize_records
from samefirm.sources.keyed_table import KeyedTable
from samefirm.streaming.feeds import append_to, for_each_batch

LATE_AFTER_SECONDS = 3_600

_MICROSECONDS_PER_DAY = 86_400_000_000


def normalized_upserts(changes: DataFrame) -> DataFrame:
    """Deduplicate valid upserts by change id and normalize their record fields."""
    upserts = valid_changes(changes).where(col("change_kind") == UPSERT)
    deduplicated = upserts.select(
        "change_id", ID, "changed_at", *RAW_FIELDS
    ).dropDuplicates(["change_id"])
    return normalize_records(deduplicated)


def normalize_changes(
    changes: DataFrame, output_dir: str, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Append upserts to the ``normalized`` table and invalid changes to ``quarantine``."""
    rejected = find_invalid_changes(changes).dropDuplicates(["change_id"])
    return (
        append_to(normalized_upserts(changes), f"{output_dir}/normalized", interval),
        append_to(rejected, f"{output_dir}/quarantine", interval),
    )


def read_normalized_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the upserts that :func:`normalize_changes` has committed so far."""
    fields = ", ".join(f"{field} string" for field in NORMALIZED_FIELDS)
    schema = f"change_id bigint, {ID} string, changed_at timestamp, {fields}"
    return spark.read.schema(schema).parquet(f"{output_dir}/normalized")


def daily_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`monitor_feed`."""
    return KeyedTable(spark, path, ["change_day", SOURCE])


def daily_counts(changes: DataFrame) -> DataFrame:
    """Count valid changes per UTC day and source.

    Reports the total, deletes, late arrivals, and upserts with no country or no blocking key.
    """
    # Use epoch arithmetic, since the date functions depend on the session time zone.
    epoch_micros = "unix_micros(changed_at)"
    epoch_days = f"({epoch_micros} - pmod({epoch_micros}, {_MICROSECONDS_PER_DAY})) div {_MICROSECONDS_PER_DAY}"
    change_day = expr(f"date_from_unix_date(int({epoch_days}))")
    is_late = (
        f"unix_micros(received_at) - {epoch_micros} > {LATE_AFTER_SECONDS * 10**6}"
    )
    is_upsert = f"change_kind = '{UPSERT}'"
    return (
        normalize_records(valid_changes(changes).dropDuplicates(["change_id"]))
        .groupBy(change_day.alias("change_day"), source_from_id().alias(SOURCE))
        .agg(
            expr("count(*) AS n_changes"),
            expr(f"count_if(change_kind = '{DELETE}') AS n_deletes"),
            expr(f"count_if({is_late}) AS n_late"),
            expr(
                f"count_if({is_upsert} AND {COUNTRY} = '{UNKNOWN_COUNTRY}') AS n_no_country"
            ),
            expr(
                f"count_if({is_upsert} AND sorted_key = '' AND phonetic_key = '') AS n_no_key"
            ),
        )
    )


def monitor_feed(
    changes: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert :func:`daily_counts` into a table. Late changes count toward their event date."""
    counts = daily_counts(changes)
    table = daily_count_table(changes.sparkSession, path)
    table.create_if_missing(counts.schema)
    return for_each_batch(counts, table.merge, path, interval)
