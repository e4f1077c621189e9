"""Tests for streaming top-k neighbour search over a large pool read in chunks."""

import numpy as np
import pyarrow as pa
import pytest

from samefirm.functions import top_cosines as search
from samefirm.functions.batches import group_consecutive_rows
from samefirm.operators import neighbours
from samefirm.operators.corpus import Corpus
from samefirm.operators.tfidf import TfidfModel
from tests.compare import assert_rows
from tests.functions.test_ceilings import fit_vocabulary, generate_texts
from tests.operators.test_neighbours import COLUMNS, expected_rows


@pytest.mark.parametrize("k", [1, 10, 150])
def test_pool_chunking_does_not_change_neighbours(monkeypatch, k):
    texts = generate_texts(1500, (0, 3), 5)
    anchors = pa.concat_arrays([texts[:70], pa.array(["", "zzz"])])
    pool = texts[20:]
    expected = search.top_cosines(anchors, pool, fit_vocabulary(pool), k)
    monkeypatch.setattr(search, "_BLOCK_BYTES", 9000)
    chunks = pool[:0], pool[:700], pool[700:701], pool[:0], pool[701:]
    actual = search._select_top_k(
        *search.streaming_top_cosines(anchors, chunks, fit_vocabulary(pool), k), k
    )
    assert all(map(np.array_equal, actual, expected))


def test_worker_releases_processed_batches():
    texts = generate_texts(500, (30, 40), 9)
    allocated_bytes = []

    def make_batch(n, batch_texts):
        ids = [f"{n:02d}-{row:03d}" for row in range(len(batch_texts))]
        constants = {"country_norm": "peru", "source": "S2", "is_anchor": n == 0}
        columns = {
            name: [value] * len(batch_texts) for name, value in constants.items()
        }
        return pa.record_batch(
            {"entity_id": ids, "match_text": batch_texts.to_pylist(), **columns}
        )

    def generate_batches():
        yield make_batch(0, texts[:1])
        for n in range(30, 0, -1):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield make_batch(n, texts)

    (actual,) = neighbours._search_long_tile(
        generate_batches(), fit_vocabulary(texts), 2, 2 * texts.nbytes
    )
    assert actual["candidate_entity_id"].to_pylist() == ["01-000", "02-000"]
    assert max(allocated_bytes) - allocated_bytes[0] < 12 * texts.nbytes


def test_small_chunks_and_batches_do_not_change_neighbours(
    dataset, labelled, monkeypatch, set_conf
):
    monkeypatch.setattr(neighbours, "_PART_BYTES", 1500)
    set_conf("spark.sql.execution.arrow.maxBytesPerBatch", "1000")
    actual = neighbours.find_nearest_neighbours(dataset.corpus)
    assert_rows(actual.select(*COLUMNS), expected_rows(labelled, 10))


def test_group_without_model_falls_back_to_first_records_by_id(spark):
    group = "'peru' AS country_norm", "'S2' AS source"
    pool = spark.range(11, 7, -1, 1).selectExpr(
        "string(id) entity_id", *group, "'ab' match_text"
    )
    empty_vocabulary = pool.selectExpr(
        *group, "array('ab') AS gram", "array(1D) AS idf"
    ).limit(0)
    corpus = Corpus(
        pool.where("entity_id = '8'"), pool, TfidfModel(empty_vocabulary, (2,))
    )
    actual = neighbours.find_nearest_neighbours(corpus, 2)
    assert_rows(actual.select(*COLUMNS), [("8", "10", 1, 0.0), ("8", "11", 2, 0.0)])


def test_groups_consecutive_rows_across_batch_boundaries():
    rows = pa.record_batch({"a": [0, 1, 1, 1, 1], "b": list("yxyyy"), "n": range(5)})
    runs = group_consecutive_rows([rows[:3], rows[:0], rows[3:4], rows[4:]], ["a", "b"])
    actual = [(key, pa.concat_batches(list(run))["n"].to_pylist()) for key, run in runs]
    assert actual == [([0, "y"], [0]), ([1, "x"], [1]), ([1, "y"], [2, 3, 4])]
