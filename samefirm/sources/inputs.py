"""Load job inputs from tables or files and validate them before the job starts."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import (
    ANCHOR,
    CANDIDATE_LIST,
    MATCH_LIST,
    POOL_SOURCES,
    RECORD_COLUMNS,
)
from samefirm.filesystem import first_input_file
from samefirm.operators.records import union_sources
from samefirm.sources.multiline import read_multiline_tsv
from samefirm.sources.tsv import leaves_quotes_open, read_tsv

TABLE_PREFIX = "table:"


@dataclass(frozen=True)
class MultiLineTsv:
    """A path to TSV files known to contain quoted line breaks, which skips the detection scan."""

    path: str


Input = DataFrame | MultiLineTsv | os.PathLike | str


def load(spark: SparkSession, source: Input, columns: Sequence[str]) -> DataFrame:
    """Load the required ``columns`` of an input, raising if the input or a column is missing.

    An input is a DataFrame, ``table:<name>`` for a catalog table, a path to ``*.parquet`` files,
    or a path to TSV files with a header row. Quoted TSV cells may span multiple lines.
    """
    if isinstance(source, DataFrame):
        df = source
    elif isinstance(source, str) and source.startswith(TABLE_PREFIX):
        df = spark.table(source.removeprefix(TABLE_PREFIX))
    else:
        df = _read_files(spark, source, columns)
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(f"{source} needs the columns {missing_columns}")
    return df if df.columns == list(columns) else df.select(*columns)


def _read_files(
    spark: SparkSession, source: Input, columns: Sequence[str]
) -> DataFrame:
    is_multiline = isinstance(source, MultiLineTsv)
    path = os.fspath(source.path if is_multiline else source)
    if first_input_file(spark, path).endswith(".parquet"):
        return spark.read.parquet(path)
    if is_multiline or leaves_quotes_open(spark, path):
        return read_multiline_tsv(spark, path, columns)
    return read_tsv(spark, path, columns)


def load_pool(spark: SparkSession, source2: Input, source3: Input) -> DataFrame:
    """Load the distinct records of both pool sources, each tagged with its source name."""
    source_dfs = (load(spark, source, RECORD_COLUMNS) for source in (source2, source3))
    return union_sources(dict(zip(POOL_SOURCES, source_dfs)))


def load_truth(spark: SparkSession, source: Input) -> DataFrame:
    """Load a label file, which lists the ground-truth pool matches for each anchor."""
    return load(spark, source, [ANCHOR, MATCH_LIST])


def load_candidate_lists(spark: SparkSession, source: Input) -> DataFrame:
    """Load a candidate file, which lists the pool records to compare with each anchor."""
    return load(spark, source, [ANCHOR, CANDIDATE_LIST])


class Sources(NamedTuple):
    """The three business record inputs: the anchor source, then the two pool sources."""

    source1: Input
    source2: Input
    source3: Input

    def load(self, spark: SparkSession) -> "Sources":
        """Load all three sources as DataFrames with the record columns."""
        return Sources(*(load(spark, source, RECORD_COLUMNS) for source in self))
