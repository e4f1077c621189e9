"""Test list decoding of cap filters and embedding deduplication against brute force."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from samefirm.llm.cap_filters import CapFilters, normalize_rows
from samefirm.llm.documents import staged
from samefirm.llm.embedding_dedup import EmbeddingDedup
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_embeddings_df(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).withColumns(
        {name: lit(0) for name in CONFLICTING_COLUMNS}
    )


def vectors_at_cosine(unit_vectors, cosine, rng):
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - unit_vectors * np.vecdot(unit_vectors, orthogonal)[:, None]
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    code = CapFilters.design(20, 70_000, 0.9, 0.1, seed=0).codes[0]
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(30, 20)))
    directions = np.array([np.concatenate(parts) for parts in product(*code.books.mT)])
    assert len(code.books) == 3 and np.allclose(np.linalg.norm(directions, axis=1), 1)
    expected = np.nonzero(
        unit_vectors @ code.rotation[:20] @ directions.T >= code.height
    )
    assert len(expected[0]) and set(zip(*code.decode(unit_vectors))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    ("dimension", "n_filters"), [(3, 10), (64, 3_000), (200, 10**8)]
)
def test_recall_at_threshold_holds_across_dimensions_and_filter_counts(
    dimension, n_filters
):
    rng = np.random.default_rng(1)
    filters = CapFilters.design(dimension, n_filters, 0.9, 0.99, seed=0)
    originals = normalize_rows(rng.normal(size=(1_000, dimension)))
    original_postings, neighbour_postings = (
        set(zip(*filters.decode(v)))
        for v in (originals, vectors_at_cosine(originals, 0.9, rng))
    )
    assert len({row for row, _ in original_postings & neighbour_postings}) >= 960


def test_links_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(1_000, 64)))
    above_threshold = vectors_at_cosine(originals[:500], 0.9001, rng)
    below_threshold = vectors_at_cosine(originals[500:], 0.8999, rng)
    vectors = np.vstack([originals, 7 * above_threshold, below_threshold])
    result_df = EmbeddingDedup().components(
        create_embeddings_df(spark, enumerate(vectors))
    )
    _, n_links, components, _ = np.array(sorted(collect_rows(result_df))).T
    assert n_links[:500].mean() >= 0.97 and n_links.max() == 1
    assert not n_links[500:1_000].any() and not n_links[1_500:].any()
    assert ((components[1_000:1_500] == np.arange(500)) == n_links[:500]).all()


def generate_anisotropic_vectors(n_vectors, mean_cosine, rng):
    """Generate vectors around one direction; the first 500 have a neighbour at cosine 0.9001."""
    residuals = normalize_rows(rng.normal(size=(n_vectors - 500, 63)))
    spread = (1 - mean_cosine) * rng.uniform(0.8, 1.2, (len(residuals), 1))
    cosines = 1 - 0.0999 / spread[:500]
    neighbour_residuals = cosines * residuals[:500] + np.sqrt(
        1 - cosines**2
    ) * vectors_at_cosine(residuals[:500], 0, rng)
    spread = np.vstack([spread, spread[:500]])
    return np.hstack(
        [
            np.sqrt(1 - spread),
            np.sqrt(spread) * np.vstack([residuals, neighbour_residuals]),
        ]
    )


@pytest.mark.parametrize("mean_cosine", [0.5, 0.7])
def test_anisotropic_candidate_fraction_is_small_and_shrinks_with_scale(
    spark, monkeypatch, mean_cosine
):
    def staged_spy(df, label):
        staged_df = staged(df, label)
        if label == "postings":
            bucket_sizes_df = staged_df.groupBy("filter").count()
            candidate_fractions.append(
                bucket_sizes_df.selectExpr(
                    f"sum(count * (count - 1)) / {n_vectors**2}"
                ).first()[0]
            )
        return staged_df

    candidate_fractions = []
    monkeypatch.setattr("samefirm.llm.embedding_dedup.staged", staged_spy)
    for n_vectors in (5_000, 20_000):
        vectors = generate_anisotropic_vectors(
            n_vectors, mean_cosine, np.random.default_rng(5)
        )
        result_df = EmbeddingDedup().components(
            create_embeddings_df(spark, enumerate(vectors))
        )
        n_links = np.array(sorted(collect_rows(result_df)))[:500, 1]
        n_true_links = (vectors[:500] @ vectors.T >= 0.9).sum(axis=1) - 1
        assert (
            n_links <= n_true_links
        ).all() and n_links.sum() >= 0.97 * n_true_links.sum() >= 485
    assert (
        candidate_fractions[1] < 0.6 * candidate_fractions[0]
        and candidate_fractions[1] < 0.25
    )


@pytest.mark.parametrize("tile_size, recall", [(512, 0.9999), (20, 0.9999), (50, 1)])
def test_clusters_and_chains_match_brute_force(spark, no_broadcast, tile_size, recall):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(60, 32)))
    cluster = vectors_at_cosine(np.repeat(centres[:1], 150, axis=0), 0.95, rng)
    chain = [centres[1:2]]
    for _ in range(20):
        chain.append(vectors_at_cosine(chain[-1], 0.93, rng))
    tight_clusters = vectors_at_cosine(
        np.repeat(np.vstack([centres[0], cluster[0], centres[2]]), 70, 0), 0.99, rng
    )
    vectors = np.vstack(
        [
            centres,
            cluster,
            *chain,
            tight_clusters,
            tight_clusters[:9],
            np.repeat(cluster[:2], 40, 0),
        ]
    )

    reachable = adjacency = vectors @ vectors.T >= 0.9
    for _ in range(6):
        reachable = reachable @ reachable
    component_ids = reachable.argmax(axis=1).tolist()
    expected = [
        (i, int(adjacency[i].sum()) - 1, component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]
    dedup = EmbeddingDedup(recall=recall, tile_size=tile_size)
    assert_rows(
        dedup.components(create_embeddings_df(spark, enumerate(vectors))), expected
    )


def test_counts_large_near_duplicate_cluster_without_materializing_pairs(spark):
    rng = np.random.default_rng(4)
    centres = normalize_rows(rng.normal(size=(300, 32)))
    cluster = vectors_at_cosine(np.repeat(centres[:1], 10_000, axis=0), 0.999, rng)
    result_df = EmbeddingDedup().components(
        create_embeddings_df(spark, enumerate([*centres[1:], *cluster]))
    )
    counts_df = result_df.groupBy("n_links", "kept").count()
    assert_rows(counts_df, [(0, True, 299), (9_999, True, 1), (9_999, False, 9_999)])


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 10))
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (3, [1.0, 1.0, 0.0]),
    ]
    rows += [(4, [-1.0, 2.0]), (4, [-1.0, 2.0]), (None, [5.0])]
    expected = [(n, 0, n, True) for n in range(10, 22)]
    expected += [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 2, 1, False),
        (3, 0, 3, True),
    ]
    expected += [(4, 1, 4, True), (4, 1, 4, True), (None, 0, None, True)]
    assert_rows(
        EmbeddingDedup().components(create_embeddings_df(spark, rows)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert EmbeddingDedup().components(create_embeddings_df(spark, [])).count() == 0
