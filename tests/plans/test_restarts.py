"""Tests that batch jobs are idempotent and store the same results after a restart."""

from unittest import mock

import pytest

from samefirm.operators.changes import apply_pool_changes, get_latest_states
from samefirm.operators.corpus import Corpus
from samefirm.operators.resolver import Resolver
from samefirm.plans import maintenance
from samefirm.queries.dataset import Dataset
from samefirm.workspace import checkpoint
from tests.brute_force.linkage import is_valid, join_ids
from tests.compare import assert_rows, collect_rows
from tests.faults import Stopped, fail_at_commit


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return Dataset(spark, data_dir, "test")


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_pool_and_key_pairs_do_not_depend_on_change_batching(
    spark, data, unlabelled, tmp_path
):
    pool_dir = f"{tmp_path}/pool"
    changes_df = data.table("pool_changes")
    pair_table = maintenance.key_pair_table(spark, f"{tmp_path}/pairs")
    maintenance.store_pool(spark, *data.sources[1:], pool_dir)
    maintenance.store_key_pairs(data.corpus, pair_table)
    with fail_at_commit(2), pytest.raises(Stopped):
        maintenance.merge_pool_changes(spark, changes_df, pool_dir)
    assert_rows(
        maintenance.read_pool(spark, pool_dir).select("entity_id"), zip(unlabelled.pool)
    )

    for batch_filter in ("change_id % 2 = 0", "change_id % 2 = 1", "true"):
        states_df = maintenance.merge_pool_changes(
            spark, changes_df.where(batch_filter), pool_dir
        )
        diff_df = maintenance.refresh_key_pairs(
            data.corpus.anchors, states_df, pair_table
        )
    assert diff_df.isEmpty()

    merged = unlabelled.after_changes
    expected = [
        (key, record.source, *record.raw, record.change_id)
        for key, record in merged.pool.items()
    ]
    assert_rows(maintenance.read_pool(spark, pool_dir), expected)
    assert_rows(pair_table.read(), merged.key_pairs())
    invalid_ids = {
        c["change_id"] for c in unlabelled.table("pool_changes") if not is_valid(c)
    }
    quarantined_df = maintenance.quarantine_table(spark, pool_dir).read()
    assert_rows(quarantined_df.select("change_id"), zip(invalid_ids))


def test_interrupted_match_update_can_be_retried(spark, data, unlabelled, tmp_path):
    pool_df = apply_pool_changes(
        data.corpus.pool, get_latest_states(data.table("pool_changes"))
    )
    removed_id = min(unlabelled.anchors)
    updated = Corpus(
        data.corpus.anchors.where(f"entity_id != '{removed_id}'"), checkpoint(pool_df)
    )
    maintenance.update_matches(data.corpus, str(tmp_path))
    with fail_at_commit(3), pytest.raises(Stopped, match="matches"):
        maintenance.update_matches(updated, str(tmp_path))
    reported_changes = collect_rows(maintenance.update_matches(updated, str(tmp_path)))
    assert reported_changes
    assert maintenance.update_matches(updated, str(tmp_path)).isEmpty()
    assert_rows(
        maintenance.last_changes_table(spark, str(tmp_path)).read(), reported_changes
    )

    matches_by_anchor = unlabelled.per_anchor(unlabelled.after_changes.resolved)
    expected = [
        (key, join_ids(ids))
        for key, ids in matches_by_anchor.items()
        if key != removed_id
    ]
    assert_rows(maintenance.match_table(spark, str(tmp_path)).read(), expected)


def test_recomputes_only_changed_countries(data, tmp_path):
    maintenance.update_matches(data.corpus, str(tmp_path))
    updated = Corpus(
        data.corpus.anchors, data.corpus.pool.where("country_norm != 'france'")
    )
    resolver = mock.Mock(wraps=Resolver())
    maintenance.update_matches(updated, str(tmp_path), resolver)
    (resolved_corpus,) = resolver.resolve.call_args.args
    assert_rows(
        resolved_corpus.anchors.select("country_norm").distinct(), [("france",)]
    )


def test_settings_change_recomputes_all_matches_in_pair_format(
    spark, data, unlabelled, tmp_path
):
    for threshold in (0.2, 0.99):
        resolver = Resolver(top_k=0, threshold=threshold)
        changes_df = maintenance.update_matches(
            data.corpus, str(tmp_path), resolver, as_pairs=True
        )
    before, after = (
        unlabelled.matches(unlabelled.key_pairs(), cutoff) for cutoff in (0.2, 0.99)
    )
    removed_df = changes_df.select("source1_entity_id", "removed_entity_ids")
    assert len(before) > len(after)
    assert_rows(
        removed_df.where("removed_entity_ids != ''"), before.keys() - after.keys()
    )
    assert_rows(
        maintenance.match_table(spark, str(tmp_path)).read(),
        unlabelled.pair_rows(after),
    )
