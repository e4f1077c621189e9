"""Tests for the built-in queries and the end-to-end pipeline on a generated corpus."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from samefirm.llm import queries, sql
from samefirm.llm.cap_filters import normalize_rows
from samefirm.llm.mixing import TemperatureSampler
from samefirm.llm.pieces import tokenizer_path
from samefirm.llm.pii_candidates import KINDS
from samefirm.llm.repetition import RepetitionRules
from samefirm.workspace import materialize
from tests.brute_force.linkage import components
from tests.compare import assert_rows, collect_rows
from tests.llm import (
    test_jaccard_join,
    test_mixing,
    test_pii,
    test_repetition,
    test_suffix_dedup,
)
from tests.llm.corpora import create_documents_df, generate_text, with_edge_case_rows
from tests.llm.test_embedding_dedup import vectors_at_cosine, create_embeddings_df
from tests.llm.test_toxicity import toxic_text


@pytest.fixture(scope="module")
def folder(shared_tables):
    return str(shared_tables / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return sorted(read_column_by_doc_id(folder, "documents", "text").items())


def read_column_by_doc_id(folder, table, column_name):
    columns = pq.read_table(f"{folder}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, sql.EXACT_DEDUP_SQL),
        (queries.collocations, sql.COLLOCATIONS_SQL),
    ],
    ids=["copies", "phrases"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.execute(statement).fetchall()
    assert expected
    assert_rows(query(spark, folder), expected)


def test_quality_rules_match_brute_force(spark, folder, texts):
    expected = [test_repetition.brute_force(*row, RepetitionRules()) for row in texts]
    assert_rows(queries.quality_rules(spark, folder), expected)


def test_suffix_dedup_matches_brute_force(spark, folder, texts):
    assert_rows(
        queries.suffix_dedup(spark, folder), test_suffix_dedup.brute_force(texts, 50)
    )


def test_jaccard_join_matches_brute_force(spark, folder, texts):
    expected = test_jaccard_join.brute_force(texts, 0.75, 5)
    assert_rows(
        queries.jaccard_join(spark, folder),
        [(*row, row[0] == row[2]) for row in expected],
    )


def test_mix_sources_matches_brute_force(spark, folder):
    rows = collect_rows(
        queries.read_table(spark, folder).select("doc_id", "text", "lang", "source")
    )
    assert_rows(
        queries.mix_sources(spark, folder),
        test_mixing.brute_force(rows, TemperatureSampler()),
    )


def test_embedding_dedup_finds_injected_near_duplicates(spark, folder, tmp_path):
    embeddings = pq.read_table(f"{folder}/embeddings.parquet")["embedding"].to_pylist()
    unit_vectors = normalize_rows(np.array(embeddings, float))
    rng = np.random.default_rng(0)
    injected = [
        vectors_at_cosine(unit_vectors[:n], cosine, rng)
        for n, cosine in ((90, 0.97), (40, 0.85))
    ]
    vectors = np.vstack([unit_vectors, *injected])
    create_embeddings_df(spark, enumerate(vectors)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    adjacency = vectors @ vectors.T >= 0.9
    groups = components(range(len(vectors)), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, min(group), n == min(group))
        for n, group in groups.items()
    ]
    assert_rows(queries.embedding_dedup(spark, str(tmp_path)), expected)


def test_personal_data(spark, folder, texts):
    results = sorted(collect_rows(queries.personal_data(spark, folder)))
    for (doc_id, text), (*actual, all_spans) in zip(texts, results, strict=True):
        spans = test_pii.find_validated_spans(text)
        counts, serialized = Counter(span[0] for span in spans), [
            "%s:%d:%d" % span for span in spans
        ]
        assert actual == [
            doc_id,
            *(counts[kind] for kind in KINDS),
            sha256(",".join(serialized)),
        ]
        assert set(serialized) <= set(all_spans.split(","))


def test_language_id_on_holdout_set(spark, folder):
    labels = read_column_by_doc_id(folder, "documents", "lang")
    results = queries.language_id(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.98
    )


def test_toxicity_on_holdout_set(spark, shared_tables):
    labels = read_column_by_doc_id(shared_tables / "sf0.1", "labels", "toxic")
    results = queries.toxicity(spark, str(shared_tables / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in results
    )
    held_out = [row for row in results if row.held_out]
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    # Some quality-0 documents are labelled toxic but have no toxic words left, so are undetectable.
    quality = read_column_by_doc_id(shared_tables / "sf0.1", "labels", "quality")
    false_negatives = [
        row.doc_id for row in held_out if labels.get(row.doc_id) and not row.predicted
    ]
    assert confusion_matrix[1, 1] > 50 * max(
        sum(map(quality.get, false_negatives)), confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 15 * len(false_negatives)


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))
    encoded = [np.array([*tokenizer.encode(text).ids, 2], "<u4") for _, text in texts]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(texts, offsets, encoded)
    ]
    assert_rows(queries.token_files(spark, folder), expected)


def test_bpe_round_trip(spark, folder, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = []
    for doc_id, text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows(queries.bpe_round_trip(spark, folder), expected)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(80, n) for n in range(150)]
    rows = [
        (*row, "aa", "big" if n % 5 else None)
        for n, row in enumerate(with_edge_case_rows(clean_texts))
    ]
    toxic_rows = [(n, toxic_text(80, n), "aa", "big") for n in range(200, 240)]
    exact_dup = (300, clean_texts[7], "aa", "big")
    near_dup = (301, clean_texts[8] + " more", None, "big")
    labels = [(n, 0) for n in range(100)] + [(n, 1) for n in range(200, 230)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df = input_df = create_documents_df(
        spark, [*rows, *toxic_rows, exact_dup, near_dup]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    ids_by_stage = [Counter(row[0] for row in collect_rows(docs_df))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        ids_by_stage.append(Counter(row[0] for row in collect_rows(docs_df)))
    initial, non_toxic, exact_deduped, near_deduped, mixed, encoded = ids_by_stage
    assert initial - non_toxic == Counter(range(200, 240))
    assert non_toxic - exact_deduped == Counter([0, 0, 150, 151, 300, None])
    assert exact_deduped - near_deduped == Counter([301])
    assert mixed.keys() < near_deduped.keys() and max(mixed.values()) > 1
    assert encoded == mixed


def test_pipeline_handles_edge_cases_and_long_texts_without_truncation(spark, tmp_path):
    texts = [generate_text(100_000, n) for n in range(5)]
    rows = [*with_edge_case_rows(texts), (99, texts[4] + " more")]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(0, 0), (None, 1), (5, None)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    expected = [
        (key, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for key, text in rows
    ]
    encoded = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    )
    assert all(row in expected[:-1] for row in encoded)
    assert sum(len(ids) > 100_000 for _, ids in encoded) == 4


def test_pipeline_handles_empty_tables(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
