"""Tests for streaming long ID lists to result files in chunks instead of as single values."""

import pytest
from pyspark.sql.functions import size, split

from samefirm import filesystem
from samefirm.columns import ANCHOR, CANDIDATE_LIST, COUNTRY, ID, MATCH_LIST, PAIR
from samefirm.operators.long_lists import build_sorted_chunks
from samefirm.sources.outputs import RESULT_NAMES, write_results
from samefirm.workspace import checkpoint
from tests.brute_force.linkage import join_ids
from tests.compare import assert_rows, collect_rows

OUTLETS = [f"S3-{n}{suffix}" for n in range(1_500) for suffix in ("", "+", "é", "🌿")]
IDS = {
    CANDIDATE_LIST: {
        "chain": OUTLETS,
        'odd "chain"': [*OUTLETS, 'S2-"9"'],
        "shop": ["b", "a"],
    },
    MATCH_LIST: {"chain": OUTLETS[::2], "shop": ["a"]},
}
ANCHORS = [*IDS[CANDIDATE_LIST], "alone"]


@pytest.fixture(scope="module")
def results(spark):
    def create_pairs(id_lists):
        rows = [
            (anchor, pool_id) for anchor, ids in id_lists.items() for pool_id in ids
        ]
        return checkpoint(spark.createDataFrame(rows, PAIR))

    anchors = spark.createDataFrame(
        [(anchor, "peru") for anchor in ANCHORS], [ID, COUNTRY]
    )
    return checkpoint(anchors), {
        column: create_pairs(id_lists) for column, id_lists in IDS.items()
    }


def read_data_lines(output_dir, column):
    parts = [part.read_bytes().splitlines(True) for part in output_dir.glob("part-*")]
    assert {part[0] for part in parts} == {f"{ANCHOR}\t{column}\n".encode()}
    assert (output_dir / "_SUCCESS").exists()
    return sorted(line for part in parts for line in part[1:])


def test_chunked_output_matches_unchunked_bytes_and_is_overwritten_on_rerun(
    results, tmp_path, set_conf
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    write_results(*results, f"{tmp_path}/cells")
    for _ in range(2):
        result_df = write_results(*results, f"{tmp_path}/in pieces", ids_per_task=100)
    for column, name in RESULT_NAMES.items():
        streamed = read_data_lines(tmp_path / "in pieces" / name, column)
        assert (
            streamed == read_data_lines(tmp_path / "cells" / name, column)
            and len(streamed) == 4
        )
    expected = [
        (key, *(join_ids(ids.get(key, [])) for ids in IDS.values())) for key in ANCHORS
    ]
    assert_rows(result_df.select(ANCHOR, *IDS), expected)


def test_chunk_size_does_not_exceed_arrow_batch_size(results, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    chunks_df = build_sorted_chunks(results[1][CANDIDATE_LIST], *PAIR)
    (chunk_sizes,) = zip(*collect_rows(chunks_df.select(size(split("piece", ",")))))
    assert max(chunk_sizes) == 70 and sum(chunk_sizes) == 2 * len(OUTLETS) + 3


def test_falls_back_to_unchunked_write_if_tasks_cannot_open_storage(
    results, tmp_path, monkeypatch
):
    def fail_to_open(uri):
        raise OSError(f"no client for {uri}")

    monkeypatch.setattr(filesystem, "open_in_task", fail_to_open)
    write_results(*results, str(tmp_path), ids_per_task=100)
    assert len(read_data_lines(tmp_path / "candidate_pairs", CANDIDATE_LIST)) == 4
