"""A worker does not stay as large as it was in its largest step."""

import resource
import subprocess
import sys
from pathlib import Path

import pyarrow as pa

from samefirm.functions.batches import release_memory
from samefirm.operators import tfidf
from samefirm.operators.shards import ShardPlan


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * resource.getpagesize()


def share_kept_after_release():
    """Runs in a process of its own, whose allocator holds nothing from other tests."""
    one, before = pa.scalar(1.0), resident_bytes()
    arrays = [pa.repeat(one, 500_000) for _ in range(40)]
    taken = resident_bytes() - before
    arrays.clear()
    release_memory()
    return (resident_bytes() - before) / taken


def test_freed_memory_goes_back_to_the_system():
    script = f"import {__name__} as test; print(test.share_kept_after_release())"
    share = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
    )
    assert float(share) < 0.3


def test_memory_is_released_after_counting_and_after_every_shard(spark, monkeypatch):
    releases = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(tfidf, "release_memory", lambda: releases.add(1))
    group = "'peru' AS country_norm", "'S2' AS source"
    rows = spark.range(0, 30, 1, 2).selectExpr(
        *group, "'ab' AS match_text", "id % 3 AS shard"
    )
    model = tfidf.TfidfModel.fit(rows)
    assert releases.value == 2

    plan = ShardPlan.of(spark.range(1).selectExpr(*group, "3L AS n_shards"))
    sizes = model.apply(
        rows, plan, lambda shard, _: pa.table({"n": [len(shard)]}), "n long"
    )
    assert [row.n for row in sizes.collect()] == [10, 10, 10]
    assert releases.value == 2 + 3
