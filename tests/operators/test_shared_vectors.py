"""Check that an anchor's vector is reused across its pairs unless the shard would be too large."""

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from samefirm.functions import grams
from samefirm.operators import features
from tests.functions.test_ceilings import fit_vocabulary, generate_texts


def test_anchor_vector_is_reused_across_non_adjacent_pairs(monkeypatch):
    texts = generate_texts(1200, (6, 14), 9)
    vectorize = grams.vectorize
    batch_sizes = []
    left = texts.take(np.arange(1000) % 200)
    right = texts[200:]
    vocabulary = fit_vocabulary(texts)
    expected = grams.paired_cosines(left, right, vocabulary)

    def vectorize_spy(batch, model):
        batch_sizes.append(len(batch))
        return vectorize(batch, model)

    monkeypatch.setattr(grams, "vectorize", vectorize_spy)
    monkeypatch.setattr(grams, "_PAIRED_BYTES", 15_000)
    assert np.array_equal(grams.paired_cosines(left, right, vocabulary), expected)
    assert sum(batch_sizes) < 1200 + len(batch_sizes)


@pytest.mark.parametrize(
    ("n_anchors", "text_bytes", "n_keys"),
    [(100, 50, 100), (100, 5_000, 1_000), (2, 50, 1_000)],
)
def test_shard_key_splits_pairs_only_for_hot_anchors_or_long_texts(
    spark, monkeypatch, n_anchors, text_bytes, n_keys
):
    monkeypatch.setattr(features, "_PAIRS_TOGETHER", 100)
    pairs = spark.range(0, 1_000, 1, 2).selectExpr(
        f"string(id % {n_anchors}) AS source1_entity_id",
        "string(id) AS candidate_entity_id",
        f"repeat('x', {text_bytes}) AS text",
    )
    shard_key = xxhash64(*features._shard_key(pairs, ["text", "text"]))
    assert pairs.select(shard_key).distinct().count() == n_keys
