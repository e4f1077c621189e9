"""Tests that restarted streams neither lose nor duplicate rows, even with out-of-order changes."""

import pytest
from pyspark.errors import StreamingQueryException
from samefirm.operators.changes import CHANGE_SCHEMA
from samefirm.queries.dataset import Dataset
from samefirm.streaming import change_feed, pool
from samefirm.streaming.feeds import await_all, read_feed
from tests import made_up
from tests.brute_force.linkage import is_valid
from tests.compare import assert_rows, collect_rows
from tests.faults import fail_at_commit


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, data_dir, "test")


def split_in_half(rows):
    return rows[: len(rows) // 2], rows[len(rows) // 2 :]


def create_feed(spark, feed_dir, table_name, schema, lots):
    feed_dir.mkdir()
    for i, batch in enumerate(lots):
        made_up.write_table(
            feed_dir / f"{i}.parquet", table_name, [row.values() for row in batch]
        )
    return read_feed(spark, str(feed_dir), schema, files_per_batch=1)


@pytest.fixture
def changes(spark, unlabelled, tmp_path):
    """Return a two-batch stream: later changes, then earlier ones plus some redelivered later ones."""
    rows = sorted(
        unlabelled.table("pool_changes"), key=lambda change: str(change["changed_at"])
    )
    earlier, later = split_in_half(rows)
    batches = later, earlier + later[::3]
    return create_feed(spark, tmp_path / "feed", "pool_changes", CHANGE_SCHEMA, batches)


def run_with_restart(start_query, committed):
    """Inject a failure at the second batch's merge (the table's third commit), then restart."""
    with fail_at_commit(3, committed), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        await_all(start_query())
    await_all(start_query())


def test_normalize_changes_deduplicates_across_restarts(
    spark, changes, unlabelled, tmp_path
):
    await_all(*change_feed.normalize_changes(changes, f"{tmp_path}/out"))
    all_changes = unlabelled.table("pool_changes")
    new_change = unlabelled.valid_changes[0] | {
        "change_id": -1,
        "change_kind": "upsert",
    }
    replay_rows = [change.values() for change in (*all_changes, new_change)]
    made_up.write_table(tmp_path / "feed/again.parquet", "pool_changes", replay_rows)
    await_all(*change_feed.normalize_changes(changes, f"{tmp_path}/out"))

    upsert_ids = [
        c["change_id"] for c in unlabelled.valid_changes if c["change_kind"] == "upsert"
    ]
    normalized_df = change_feed.read_normalized_changes(spark, f"{tmp_path}/out")
    assert_rows(normalized_df.select("change_id"), zip([-1, *upsert_ids]))
    invalid_ids = {
        change["change_id"] for change in all_changes if not is_valid(change)
    }
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("change_id"),
        zip(invalid_ids),
    )


def test_daily_counts_match_batch_result_after_restart(spark, data, changes, tmp_path):
    run_with_restart(
        lambda: change_feed.monitor_feed(changes, f"{tmp_path}/out"), committed=True
    )
    batch_counts = collect_rows(change_feed.daily_counts(data.table("pool_changes")))
    assert_rows(
        change_feed.daily_count_table(spark, f"{tmp_path}/out").read(), batch_counts
    )


def test_query_with_trigger_interval_keeps_processing_new_files(
    spark, data, unlabelled, tmp_path
):
    feed_df = create_feed(
        spark, tmp_path / "feed", "pool_changes", CHANGE_SCHEMA, lots=[]
    )
    table = change_feed.daily_count_table(spark, f"{tmp_path}/out")
    query = change_feed.monitor_feed(feed_df, table.path, interval="1 second")
    try:
        assert table.read().isEmpty()
        rows = [change.values() for change in unlabelled.table("pool_changes")]
        made_up.write_table(tmp_path / "late.parquet", "pool_changes", rows)
        (tmp_path / "feed/late.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_rows(table.read(), collect_rows(change_feed.daily_counts(data.changes)))


@pytest.mark.parametrize("committed", [False, True])
def test_normalized_pool_recovers_after_restart(
    spark, data, changes, unlabelled, tmp_path, committed
):
    path = f"{tmp_path}/out"
    run_with_restart(
        lambda: pool.maintain_pool(changes, data.records("S2", "S3"), path), committed
    )
    pool_df = pool.normalized_pool_table(spark, path).read()
    expected = [
        (entity_id, record.match_text, record.change_id)
        for entity_id, record in unlabelled.after_changes.pool.items()
    ]
    assert_rows(pool_df.select("entity_id", "match_text", "last_change_id"), expected)


def test_current_matches_recover_after_restart(
    spark, data, changes, unlabelled, tmp_path
):
    path = f"{tmp_path}/out"
    run_with_restart(
        lambda: pool.maintain_matches(changes, data.corpus, path), committed=False
    )
    matches_df = pool.current_match_table(spark, path).read()
    assert_rows(matches_df, unlabelled.matches_of_changed_records())
