"""Tests for approximate search recall and limits on the number of comparisons."""

import pytest
from pyspark.sql import functions as F

from samefirm.columns import GROUP, ID, PAIR, TEXT
from samefirm.operators.corpus import Corpus
from samefirm.operators.shards import RECORD_BYTES, ShardPlan
from samefirm.operators.word_search import WordSearch, number_search_inputs
from samefirm.workspace import materialize
from tests.compare import assert_rows, collect_rows

COLUMNS = [*PAIR, "neighbour_rank", "cosine"]
# Three tokens with cardinalities 7, 11 and 13, plus a house number. Only the number is rare.
COMMON_WORDS = (
    "format_string('alpha%d bravo%d carlo%d %d', id % 7, id % 11, id % 13, id DIV 1001)"
)


def records(spark, source, n_rows, text_expr):
    id_expr = f"'{source}-' || id AS {ID}"
    df = spark.range(n_rows).selectExpr(
        id_expr, "'peru' AS country_norm", "'S2' AS source", text_expr
    )
    return materialize(df.toDF(ID, *GROUP, TEXT), "records")


@pytest.mark.parametrize("cell_size", [9, 100_000])
def test_finds_near_duplicates_in_edge_case_data(
    dataset, labelled, no_broadcast, cell_size
):
    neighbours_df = WordSearch(cell_size=cell_size).neighbours(dataset.corpus)
    exact_rows = [(*pair, *ranking) for pair, ranking in labelled.neighbours().items()]
    near_duplicates = [row for row in exact_rows if row[-1] >= 0.9]
    assert_rows(neighbours_df.where("cosine >= 0.9").select(*COLUMNS), near_duplicates)


def test_results_do_not_depend_on_partitioning(dataset, set_conf, monkeypatch):
    search = WordSearch(window=4, shortlist=2, cell_size=200)
    corpus = dataset.corpus
    expected = collect_rows(search.neighbours(corpus, 2))
    set_conf("spark.sql.shuffle.partitions", 3)
    monkeypatch.setattr("samefirm.operators.shards.SHARD_BYTES", (5_000, 5_000))
    repartitioned = Corpus(
        corpus.anchors.repartition(5), corpus.pool.repartition(7), corpus.model
    )
    assert_rows(search.neighbours(repartitioned, 2), expected, tolerance=0)


def test_identical_texts_match_regardless_of_token_frequency(spark):
    words = ["tom", "ann", "bob", "eve", "ida", "kim", "lee"]
    texts = ["tom tom tom", "a a a a a", *(" ".join(words[:n]) for n in range(1, 8))]
    distractors = [f"a {' '.join(words)} {n}" for n in range(300)]

    def create_records(source, source_texts):
        rows = [
            (f"{source}-{n}", "peru", source, text)
            for n, text in enumerate(source_texts)
        ]
        return materialize(spark.createDataFrame(rows, [ID, *GROUP, TEXT]), "records")

    corpus = Corpus(
        create_records("S1", texts), create_records("S2", texts + distractors)
    )
    pairs_df = (
        WordSearch(window=1, cell_size=1).neighbours(corpus, top_k=20).select(*PAIR)
    )
    assert {(f"S1-{n}", f"S2-{n}") for n in range(len(texts))} <= set(
        collect_rows(pairs_df)
    )


def test_comparisons_per_anchor_stay_bounded_as_pool_grows(spark):
    anchors = records(spark, "S1", 500, COMMON_WORDS)
    search = WordSearch(window=64)
    totals = []
    for n_pool in (3_003, 60_060):
        corpus = Corpus(anchors, records(spark, "S2", n_pool, COMMON_WORDS))
        search_inputs = number_search_inputs(corpus, 3)
        comparisons_df = search.compare(
            search_inputs[0].union(search_inputs[1]), corpus.model, 3
        )
        totals.append(comparisons_df.agg(F.sum("n_compared")).first()[0])
    assert max(totals) <= 500 * 4 * 64
    nearest_df = search.neighbours(corpus, 3).where("neighbour_rank = 1").select(*PAIR)
    assert_rows(nearest_df, [(f"S1-{n}", f"S2-{n}") for n in range(500)])


def test_cell_size_stays_bounded_with_skewed_anchors_and_pool(spark):
    anchors = records(spark, "S1", 6_000, "'parcel point 7 depot way'")
    corpus = Corpus(
        anchors, records(spark, "S2", 20_000, "'parcel point ' || id || ' depot way'")
    )
    search = WordSearch(cell_size=500)
    search_inputs = number_search_inputs(corpus, 1)
    union_df = search_inputs[0].union(search_inputs[1])
    entries_df = search.entries(
        union_df, corpus.model, ShardPlan.even(union_df, RECORD_BYTES)
    )
    assert entries_df.groupBy("cell").count().agg(F.max("count")).first()[0] < 1_500
    neighbour_counts_df = search.neighbours(corpus, 1).groupBy(PAIR[1]).count()
    assert collect_rows(neighbour_counts_df) == [("S2-7", 6_000)]


def test_zero_top_k_returns_no_neighbours(dataset):
    assert WordSearch().neighbours(dataset.corpus, 0).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"window": 0}, {"coverage": 2}, {"close": -1}, {"refinements": -1}]
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        WordSearch(**settings)
