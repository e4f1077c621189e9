"""Tests for KeyedTable merges, including recovery from interrupted writes."""

import pyarrow.parquet as pq
import pytest

from samefirm import filesystem
from samefirm.sources.keyed_table import KeyedTable
from tests.compare import assert_rows
from tests.faults import Stopped, fail_at_commit


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "value int, key string")


@pytest.mark.parametrize("merges_per_digest", [2, 32])
def test_merge_upserts_and_deletes_by_key(spark, tmp_path, rows, merges_per_digest):
    table = KeyedTable(spark, str(tmp_path), ["key"], merges_per_digest)
    table.merge(rows((1, "a"), (2, "a"), (3, "b"), (4, "c")))
    initial_snapshot_df = table.read()
    table.merge(
        rows((5, "a"), (6, "d"), (7, "d")), removed=rows((0, "b"), (0, "d"), (0, "z"))
    )
    assert_rows(table.read(), [(5, "a"), (4, "c"), (6, "d"), (7, "d")])
    for _ in range(2):
        table.merge(rows((8, "b")), removed=rows((0, "d")))
        assert_rows(table.read(), [(5, "a"), (8, "b"), (4, "c")])
    table.compact()
    assert_rows(table.read(), [(5, "a"), (8, "b"), (4, "c")])
    assert_rows(initial_snapshot_df, [(1, "a"), (2, "a"), (3, "b"), (4, "c")])


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(rows((1, "a")))
    with fail_at_commit(1), pytest.raises(Stopped):
        table.merge(rows((2, "a")))
    assert_rows(table.read(), [(1, "a")])
    table.merge(rows((3, "a")))
    assert_rows(table.read(), [(3, "a")])


def test_merges_limit_write_amplification_and_avoid_file_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        filesystem, "matching_paths", lambda *_: pytest.fail("a folder was listed")
    )
    table = KeyedTable(spark, str(tmp_path), ["id"], merges_per_digest=3)
    table.create_if_missing("id long")
    for batch in range(29):
        table.merge(spark.range(10 * batch, 10 * batch + 10, numPartitions=1))
    assert_rows(table.read(), zip(range(290)))
    n_rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert n_rows_written == 290 + 3 * 270


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, f"{tmp_path}/absent", ["key"]).read()
