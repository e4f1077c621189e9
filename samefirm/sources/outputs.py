"""Job outputs: result files and saved matcher models."""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from samefirm import filesystem
from samefirm.columns import ANCHOR, CANDIDATE, CANDIDATE_LIST, ID, MATCH_LIST
from samefirm.operators.long_lists import build_sorted_chunks, stream_lists
from samefirm.operators.pairs import (
    find_skewed_anchors,
    collect_lists_with_skew,
    to_long_format,
)
from samefirm.operators.skew import ROWS_PER_SALT
from samefirm.sources.tsv import write_tsv
from samefirm.workspace import checkpoint

log = logging.getLogger(__name__)

CANDIDATES_NAME = "candidate_pairs"
MATCHES_NAME = "matching_results"
RESULT_NAMES = {CANDIDATE_LIST: CANDIDATES_NAME, MATCH_LIST: MATCHES_NAME}

_PART = r"part-[^/]*\.csv"
_NEEDS_QUOTES = '["\t\r\n]'


def check_replaceable(spark: SparkSession, output_dir: str, *names: str) -> None:
    """Raise if a result would overwrite anything other than part files from a previous run."""
    for name in names:
        files = filesystem.iter_data_files(spark, f"{output_dir}/{name}")
        unexpected_file = next(
            (path for path in files if not re.search(f"/{name}/{_PART}$", path)), None
        )
        if unexpected_file:
            raise FileExistsError(
                f"{unexpected_file} is in the way, and no earlier run wrote it"
            )


def result_path(output_dir: str, column: str) -> str:
    """Return the candidate or match output folder for the given list column."""
    return f"{output_dir}/{RESULT_NAMES[column]}"


def write_results(
    anchors: DataFrame,
    pair_sets: Mapping[str, DataFrame],
    output_dir: str,
    ids_per_task: int = ROWS_PER_SALT,
) -> DataFrame:
    """Write a file with one row per anchor for each set of pairs, overwriting previous output.

    ``pair_sets`` maps a list column to distinct, checkpointed pairs. A list with more than about
    ``ids_per_task`` ids is sorted in chunks across tasks and streamed to the file instead of being
    materialized as one value, so it can be any length. Both paths produce identical bytes.

    Returns the same rows as :func:`collect_lists_per_anchor`. Long lists are built lazily.
    """
    spark = anchors.sparkSession
    skewed_keys = find_skewed_anchors(pair_sets, ids_per_task)
    if skewed_keys is None or not filesystem.is_readable_in_tasks(spark, output_dir):
        id_lists = checkpoint(collect_lists_with_skew(anchors, pair_sets, skewed_keys))
        for column in pair_sets:
            _write_cells(id_lists, column, output_dir)
        return id_lists

    def filter_by_skew(how: str) -> tuple[DataFrame, dict[str, DataFrame]]:
        filtered_pair_sets = {
            name: pairs.join(skewed_keys, ANCHOR, how)
            for name, pairs in pair_sets.items()
        }
        return anchors.join(skewed_keys.toDF(ID), ID, how), filtered_pair_sets

    short_lists, (skewed_anchors, skewed_pair_sets) = checkpoint(
        collect_lists_with_skew(*filter_by_skew("anti"))
    ), filter_by_skew("semi")
    for column, pairs in skewed_pair_sets.items():
        unpaired_df = to_long_format(skewed_anchors, pairs, column).where(
            col(column) == ""
        )
        output_df = short_lists.select(ANCHOR, column).union(unpaired_df)
        path = _write_cells(output_df, column, output_dir, mark_success=False)
        _write_long_lists(pairs, column, path)
        filesystem.write_text(spark, f"{path}/_SUCCESS", "")
    return short_lists.union(
        collect_lists_with_skew(skewed_anchors, skewed_pair_sets, skewed_keys)
    )


def write_pairs(
    anchors: DataFrame, pairs: DataFrame, column: str, output_dir: str
) -> DataFrame:
    """Write a result file with one id per row, and return those rows."""
    output_df = to_long_format(anchors, pairs, column)
    _write_cells(output_df, column, output_dir)
    return output_df


def write_candidates(id_lists: DataFrame, output_dir: str) -> str:
    """Write prebuilt candidate lists, overwriting previous output, and return the path."""
    return _write_cells(id_lists, CANDIDATE_LIST, output_dir)


def write_matches(id_lists: DataFrame, output_dir: str) -> str:
    """Write prebuilt match lists, overwriting previous output, and return the path."""
    return _write_cells(id_lists, MATCH_LIST, output_dir)


def _write_cells(
    id_lists: DataFrame, column: str, output_dir: str, mark_success: bool = True
) -> str:
    name = RESULT_NAMES[column]
    check_replaceable(id_lists.sparkSession, output_dir, name)
    log.info("writing %s", result_path(output_dir, column))
    return write_tsv(
        id_lists.select(ANCHOR, column), output_dir, name, "overwrite", mark_success
    )


def _write_long_lists(pairs: DataFrame, column: str, path: str) -> None:
    """Append part files for a bounded number of anchors to the folder ``path``.

    Spark's writers end a line after every row, so tasks write these files directly. Each task
    attempt uses a unique hidden file name, and only successful attempts are renamed to be visible.
    """
    spark = pairs.sparkSession
    qualified_path = filesystem.qualify_path(spark, path)
    needs_quoting_df = (
        pairs.where(col(CANDIDATE).rlike(_NEEDS_QUOTES)).select(ANCHOR).distinct()
    )
    quoted_list_anchors = {anchor for (anchor,) in needs_quoting_df.collect()}

    def write_cell(
        stream: pa.NativeFile, chunks: Iterable[bytes], is_quoted: bool
    ) -> None:
        stream.write(b'"' * is_quoted)
        for chunk in chunks:
            stream.write(chunk.replace(b'"', b'""'))
        stream.write(b'"' * is_quoted)

    def write_part_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = filesystem.open_in_task(qualified_path)
        for anchor, chunks in stream_lists(batches):
            name = f"part-{uuid.uuid4()}.csv"
            with fs.open_output_stream(f"{base_path}/_{name}") as stream:
                stream.write(f"{ANCHOR}\t{column}\n".encode())
                write_cell(
                    stream, [anchor.encode()], bool(re.search(_NEEDS_QUOTES, anchor))
                )
                stream.write(b"\t")
                write_cell(stream, chunks, anchor in quoted_list_anchors)
                stream.write(b"\n")
            yield pa.record_batch({"name": [name]})

    written_files = build_sorted_chunks(pairs, ANCHOR, CANDIDATE).mapInArrow(
        write_part_files, "name string"
    )
    for (name,) in written_files.collect():
        filesystem.rename(spark, f"{path}/_{name}", f"{path}/{name}")


def save_matcher(
    spark: SparkSession,
    matcher: PipelineModel,
    path: str,
    measures: Mapping | None = None,
) -> None:
    """Save a matcher with its feature order. It supersedes the previous version once complete.

    ``measures`` names the phonetic encoding and similarity metric used for its training features.
    """
    folder = filesystem.version_folder(
        path, filesystem.next_version(spark, path), "matcher"
    )
    matcher.save(folder)
    if measures:
        filesystem.write_text(spark, f"{folder}/measures.json", json.dumps(measures))
    filesystem.mark_complete(spark, folder)


def load_matcher(
    spark: SparkSession, path: str, measures: Mapping | None = None
) -> PipelineModel:
    """Load the latest matcher at ``path``, raising if it was trained with different ``measures``."""
    versions = filesystem.list_complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no matcher has been saved at {path}")
    if measures and filesystem.exists(
        spark, measures_path := f"{versions[-1]}/measures.json"
    ):
        training_measures = json.loads(filesystem.read_text(spark, measures_path))
        if training_measures != measures:
            raise ValueError(
                f"the matcher at {path} was trained with other measures: {training_measures}"
            )
    return PipelineModel.load(versions[-1])
