"""Test the shared document helpers: corpus-wide counts, balanced sampling and prefix sums."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from samefirm.llm import corpus_counts, documents
from samefirm.llm.words import Words
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, generate_text


@pytest.mark.parametrize("direct_blocks, most_senders", [(100, 100), (10, 5)])
def test_blocks_have_bounded_size_and_receive_global_counts(
    spark, monkeypatch, direct_blocks, most_senders
):
    def checked_repeated_keys(
        partial_counts, repeated_keys=corpus_counts._repeated_keys
    ):
        if len(partial_counts) > most_senders:
            raise AssertionError(f"a bucket has {len(partial_counts)} rows")
        return repeated_keys(partial_counts)

    monkeypatch.setattr(
        corpus_counts,
        "_repeated_keys",
        lambda partial_counts: checked_repeated_keys(partial_counts),
    )
    monkeypatch.setattr(corpus_counts, "DIRECT_BLOCKS", direct_blocks)
    monkeypatch.setattr(corpus_counts, "KEYS_PER_BUCKET", 1_000)
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(documents, "_COPIES_PER_TASK", 300)
    rows = [(n, generate_text(5, n)) for n in range(1_000)] + [
        (None, "one row many times")
    ] * 1_000

    def hash_words(texts):
        return Words.between_spaces(texts).hashes().items

    def count_first_words(block, counts):
        word_hashes = Words.between_spaces(block["text"]).hashes()
        first_word_counts = counts.of(
            word_hashes.items[word_hashes.offsets[:-1]]
        ).astype(int)
        return pa.table(
            {
                "text": block["text"],
                "n": first_word_counts,
                "n_rows": [len(block)] * len(block),
            }
        )

    texts_df = documents.select_id_and_text(create_documents_df(spark, rows))
    schema = "text string, n long, n_rows long"
    result_df = corpus_counts.map_with_counts(
        texts_df, hash_words, count_first_words, schema, 6
    )
    result_rows = result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (
        "ReusedExchange [doc_id" in final_plan
        and "hashpartitioning(block" not in final_plan
    )
    expected_counts = Counter(word for _, text in rows for word in text.split())
    expected = [(text, expected_counts[text.split()[0]]) for _, text in rows]
    assert sorted(row[:2] for row in result_rows) == sorted(expected)
    assert max(n_rows for *_, n_rows in result_rows) < 100


def test_balanced_sample_is_bounded_and_preserves_rare_labels(spark):
    df = spark.range(20_000).selectExpr("id", "least(id DIV 50, 1) AS label")
    sample_df = documents.balanced_sample(df, "label", "id", 400)
    label_counts = Counter(row.label for row in sample_df.collect())
    assert label_counts[0] == 50 and 150 < label_counts[1] < 250


def test_prefix_sums_carry_across_buckets(spark):
    df = spark.range(-50, 50).select(
        "id", F.abs("id").alias("n"), pmod("id", 2).alias("odd")
    )
    prefix_sums_df = documents.with_prefix_sum(
        df, "n", "id", shelf_bits=3, group=["odd"]
    )
    groups = range(-50, 50, 2), range(-49, 50, 2)
    expected = [
        row for ids in groups for row in zip(ids, accumulate(map(abs, ids), initial=0))
    ]
    assert_rows(prefix_sums_df.select("id", "before"), expected)
