"""Tests for business ID reconciliation across pool changes against a brute-force reference."""

from collections import Counter

import pytest

from samefirm.operators.succession import reconcile_business_ids
from samefirm.plans import business_ids, maintenance
from samefirm.queries.dataset import Dataset
from tests.brute_force.linkage import duplicate_groups, grouped
from tests.compare import assert_rows
from tests.faults import Stopped, fail_at_commit


def expected_id_assignments(old_ids, new_groups, run_label):
    """Return the expected record assignments and retired IDs.

    ``old_ids`` and ``new_groups`` map each record ID to its group before and after the changes.
    """
    overlaps = Counter(
        (old_ids[key], new_groups[key]) for key in old_ids.keys() & new_groups.keys()
    )
    successors = {
        old_id: min(pairs, key=lambda pair: (-overlaps[pair], pair))[1]
        for old_id, pairs in grouped(overlaps, lambda pair: pair[0]).items()
    }
    id_by_group = {group: run_label + group for group in new_groups.values()}
    for successor, predecessors in grouped(successors, successors.get).items():
        id_by_group[successor] = min(
            predecessors, key=lambda old_id: (-overlaps[old_id, successor], old_id)
        )
    rows = []
    for key in old_ids.keys() | new_groups.keys():
        previous_id = old_ids.get(key)
        current_id = id_by_group.get(new_groups.get(key))
        statuses = {
            "added": previous_id is None,
            "removed": current_id is None,
            "kept": previous_id == current_id,
            "merged": successors.get(previous_id) == new_groups.get(key),
            "moved": True,
        }
        rows.append(
            (key, previous_id, current_id, next(filter(statuses.get, statuses)))
        )
    retired_ids = set(old_ids.values()) - set(id_by_group.values())
    return rows, [
        (old_id, id_by_group.get(successors.get(old_id))) for old_id in retired_ids
    ]


@pytest.fixture(scope="module")
def expected(unlabelled):
    old_ids, new_groups = (
        {key: min(ids) for key, ids in duplicate_groups(linkage.pool).items()}
        for linkage in (unlabelled, unlabelled.after_changes)
    )
    return expected_id_assignments(old_ids, new_groups, "R2-")


def test_reconciles_merges_splits_and_ties(spark, no_broadcast):
    old_ids = dict(zip("abcdefghijkl", "AAABBCCDEEFG"))
    new_groups = dict(zip("abcdefgijklm", "aacaaffijkkm"))
    rows, retired = expected_id_assignments(old_ids, new_groups, "new-")
    assert {row[-1] for row in rows} == {"added", "removed", "kept", "merged", "moved"}
    assert sorted(retired) == [("B", "A"), ("D", None), ("G", "F")]
    result = reconcile_business_ids(
        spark.createDataFrame(list(old_ids.items()), ["entity_id", "business_id"]),
        spark.createDataFrame(list(new_groups.items()), ["entity_id", "group_id"]),
        "new-",
    )
    assert_rows(result.records, rows)
    assert_rows(result.retired, retired)
    assert_rows(result.issued, [("new-c",), ("new-j",), ("new-m",)])


def test_update_is_restartable_and_idempotent(spark, data_dir, expected, tmp_path):
    data = Dataset(spark, data_dir, "test")
    dirs = (f"{tmp_path}/pool", f"{tmp_path}/ids")
    maintenance.store_pool(spark, *data.sources[1:], dirs[0])
    business_ids.assign_business_ids(spark, *dirs)
    with fail_at_commit(5), pytest.raises(Stopped, match="crosswalk"):
        business_ids.update_business_ids(spark, *dirs, data.changes, "R2-")
    rows, retired = expected
    assert_rows(
        business_ids.update_business_ids(spark, *dirs, data.changes, "R2-"), rows
    )
    rerun_df = business_ids.update_business_ids(spark, *dirs, data.changes, "R2-")
    assert_rows(rerun_df.select("status").distinct(), [("kept",)])

    crosswalk = business_ids.crosswalk_table(spark, dirs[1])
    assert_rows(
        crosswalk.read(), [(key, new_id) for key, _, new_id, _ in rows if new_id]
    )
    retired_df = business_ids.retired_table(spark, dirs[1]).read()
    assert_rows(retired_df, [(*ids, "R2-") for ids in retired])
    moves_df = business_ids.last_moves_table(spark, dirs[1]).read()
    assert_rows(moves_df, [row for row in rows if row[-1] != "kept"])


def test_rejects_business_id_reuse(spark, data_dir, tmp_path):
    data = Dataset(spark, data_dir, "test")
    output_dir = str(tmp_path)
    records_df = spark.createDataFrame(
        [("S2-1", "", "", "")], data.sources.source2.schema
    )
    maintenance.store_pool(spark, records_df, records_df.limit(0), output_dir)
    business_ids.assign_business_ids(spark, output_dir, output_dir)
    conflicting_df = spark.createDataFrame(
        [("S2-2", "R2-S2-1")], ["entity_id", "business_id"]
    )
    business_ids.crosswalk_table(spark, output_dir).replace(conflicting_df)
    with pytest.raises(ValueError, match="R2-S2-1 has been in use"):
        business_ids.update_business_ids(
            spark, output_dir, output_dir, data.changes.limit(0), "R2-"
        )
