"""Jobs that ingest delivered source files, quarantining malformed lines instead of failing."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import RECORD_COLUMNS
from samefirm.filesystem import first_input_file
from samefirm.operators.skew import join_many_to_one
from samefirm.sources.inputs import load
from samefirm.sources.keyed_table import KeyedTable
from samefirm.sources.multiline import (
    RECORD_KEY,
    mark_records,
    parse_records,
    read_marked_lines,
)
from samefirm.sources.tsv import LINE_COLUMNS, parse_lines, read_lines
from samefirm.workspace import checkpoint, materialize


class Delivery(NamedTuple):
    """The two output tables of a load. Each non-header, non-blank line is in exactly one."""

    records: DataFrame
    quarantine: DataFrame


def load_deliveries(
    spark: SparkSession, lines: DataFrame | str, output_dir: str
) -> Delivery:
    """Load TSV deliveries into the tables in ``output_dir`` and return those tables.

    ``lines`` is a DataFrame of numbered lines, or a file or directory path. A redelivered file
    replaces all rows previously loaded from it, so loads are idempotent.
    """
    if isinstance(lines, str):
        first_input_file(spark, lines)
        lines = read_lines(spark, lines)
    lines = load(spark, lines, LINE_COLUMNS)
    parsed = checkpoint(parse_lines(lines))
    accepted = parsed.where("reason IS NULL").select(
        "line_id", "file_name", *RECORD_COLUMNS
    )
    rejected = parsed.where("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")
    _store_delivery(Delivery(accepted, rejected), lines, output_dir)
    return read_deliveries(spark, output_dir)


def load_multiline_deliveries(
    spark: SparkSession, lines: DataFrame | str, output_dir: str
) -> DataFrame:
    """Like :func:`load_deliveries`, for files whose quoted fields contain line breaks.

    Records are keyed by file and first line number. Every line of a malformed record is quarantined
    with that ``record_line_no``. These tables have different schemas, so they need a separate
    ``output_dir``. Returns all records of this load, as :func:`parse_records` does.
    """
    if isinstance(lines, str):
        first_input_file(spark, lines)
        marked_lines = read_marked_lines(spark, lines)
    else:
        marked_lines = mark_records(load(spark, lines, LINE_COLUMNS[1:]))
    parsed = materialize(parse_records(marked_lines), "records")
    errors = parsed.where("reason IS NOT NULL").select("file_name", "line_no", "reason")
    rejected = join_many_to_one(
        marked_lines,
        materialize(errors.toDF(*RECORD_KEY, "reason"), "faults"),
        RECORD_KEY,
    )
    accepted = parsed.where("reason IS NULL").drop("reason")
    _store_delivery(
        Delivery(accepted, rejected.drop("ends_inside")), marked_lines, output_dir
    )
    return parsed


def read_deliveries(spark: SparkSession, output_dir: str) -> Delivery:
    """Read the records and quarantine tables from ``output_dir``."""
    return Delivery(
        *(_delivery_table(spark, output_dir, name).read() for name in Delivery._fields)
    )


def _store_delivery(delivery: Delivery, lines: DataFrame, output_dir: str) -> None:
    files = lines.select("file_name").distinct()
    for name, df in delivery._asdict().items():
        table = _delivery_table(lines.sparkSession, output_dir, name)
        if table.exists() and set(table.read().columns) != set(df.columns):
            raise ValueError(f"{output_dir} holds the tables of the other kind of load")
        table.merge(df, removed=files)


def _delivery_table(spark: SparkSession, output_dir: str, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/{name}", ["file_name"])
