"""Check the CRF against exhaustive tag enumeration, and toxicity scoring on unseen documents."""

import random
import re
from itertools import product
from unittest import mock

import numpy as np
import pytest

from samefirm.functions.ragged import Ragged
from samefirm.llm.crf import ChainCrf
from samefirm.llm.toxicity import THRESHOLD, ToxicityModel
from samefirm.llm.words import hash_spans
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    generate_text,
    with_edge_case_rows,
    words,
)

# Fictional words used only in tests.
INSULTS = ["grobnik", "Vurzel", "quäxling"]


def toxic_text(length, seed):
    rng = random.Random(seed)
    tokens = words(length, seed)
    for _ in range(2 + length // 60):
        tokens.insert(rng.randrange(length), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (toxic_text if n % 5 == 0 else generate_text)(20 + n % 200, n))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    duplicated_text = toxic_text(100, "copied") + " harmless"
    rows += [(n, duplicated_text) for n in range(400, 500)] + [(500, None), (501, "")]
    labels += [(n, 1) for n in range(400, 500)] + [(500, 0), (501, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return ToxicityModel.fit(create_documents_df(spark, rows), labels)


def tag_probabilities(crf, features):
    """Return the probability of every possible tag sequence."""
    weights = dict(zip(crf.features, crf.weights))
    emissions = [
        crf.bias[0] + sum(weights.get(feature, 0) for feature in row)
        for row in features
    ]
    scores = {
        tags: np.exp(
            np.dot(tags, emissions) + crf.transitions[(0, *tags), (*tags, 0)].sum()
        )
        for tags in product((0, 1), repeat=len(features))
    }
    return {tags: score / sum(scores.values()) for tags, score in scores.items()}


def test_marginals_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=4), rng.normal(size=1), rng.normal(size=(2, 2))
    crf = ChainCrf(np.arange(4, dtype=np.uint64), *weights)
    features = rng.integers(6, size=(17, 2), dtype=np.uint64)
    sequences = Ragged.from_lengths(np.array([9, 0, 1, 7]), features)
    tags = rng.integers(2, size=17)
    boundaries = sequences.offsets[1:-1]

    expected = [
        sum(
            prob * np.array(path) for path, prob in tag_probabilities(crf, rows).items()
        )
        for rows in np.split(features, boundaries)
    ]
    assert np.allclose(crf.marginals(sequences), np.concatenate(expected))

    def compute_loss(perturbed_crf):
        examples = zip(np.split(features, boundaries), np.split(tags, boundaries))
        return -sum(
            np.log(tag_probabilities(perturbed_crf, rows)[tuple(labels)])
            for rows, labels in examples
        )

    for name, gradient in zip(crf._fields[1:], crf.gradients(sequences, tags)):
        step = 1e-6 * rng.normal(size=gradient.shape)
        crf_plus, crf_minus = (
            crf._replace(**{name: getattr(crf, name) + s}) for s in (step, -step)
        )
        assert (compute_loss(crf_plus) - compute_loss(crf_minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def brute_force_score(model, text):
    """Compute the reference score for a short text, reusing only the library's span hash."""

    def hash_feature(token_bytes, feature_type):
        data = np.frombuffer(token_bytes, np.uint8)
        return (
            hash_spans(data, np.array([0]), np.array([len(data)]))
            + np.uint64(feature_type)
        )[0]

    tokens = [token.encode() for token in re.findall(r"[^\W_]+", text.lower())]
    features = [
        [
            hash_feature(token[:n], feature_type)
            for feature_type, n in enumerate((None, 4, 6))
        ]
        for token in tokens
    ]
    paths = tag_probabilities(model.tagger, features).items()
    marginals = sum(prob * np.array(path) for path, prob in paths)
    mean_prob, max_prob = (marginals.mean(), marginals.max()) if tokens else (0, 0)
    return 1 / (
        1 + np.exp(-np.dot(model.calibration, [np.log1p(100 * mean_prob), max_prob, 1]))
    )


def test_scores_match_brute_force(spark, model):
    texts = [toxic_text(n, n) for n in range(1, 8)] + [
        generate_text(n, n, "cc") for n in range(5)
    ]
    texts += ["GROBNIK, grobniks; grob-nik!", "vurz_el “vurzel” 42"]
    expected = [(n, brute_force_score(model, text)) for n, text in enumerate(texts)]
    scores = model.score(create_documents_df(spark, enumerate(texts)))
    assert_rows(scores.select("doc_id", "score"), expected)


def test_calibration_uses_held_out_documents(spark, monkeypatch):
    monkeypatch.setattr(
        ToxicityModel, "from_tagged_tokens", mock_fit_tagger := mock.Mock()
    )
    rows = [(n, f"{generate_text(99, n)} text{n}") for n in range(200)]
    labels = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS toxic")
    ToxicityModel.fit(create_documents_df(spark, rows), labels, max_snippets=50_000)
    snippets, max_snippets = mock_fit_tagger.call_args.args
    train_markers = [
        tokens[-1]
        for (tokens,) in collect_rows(snippets.select("tokens"))
        if len(tokens) < 32
    ]
    held_out = mock_fit_tagger.return_value.calibrated.call_args.args[0].select("text")
    calibration_markers = [text.split()[-1] for (text,) in collect_rows(held_out)]
    assert sorted(train_markers + calibration_markers) == sorted(
        f"text{n}" for n in range(200)
    )
    assert (
        30 < len(calibration_markers) < 70
        and max_snippets == 50_000
        and snippets.count() == 4 * len(train_markers)
    )


def test_classifies_unseen_documents(spark, model):
    lengths = [10, 50, 300, 2_000] * 10 + [100_000]
    toxic = [(1, toxic_text(length, 1_000 + n)) for n, length in enumerate(lengths)]
    clean = [(0, generate_text(length, 2_000 + n)) for n, length in enumerate(lengths)]
    clean.append((0, "harmless harmless harmless"))
    scores = model.score(create_documents_df(spark, toxic + clean)).collect()
    assert all((row.score >= THRESHOLD) == row.doc_id for row in scores)


def test_spans_use_code_point_offsets_into_original_text(spark, model):
    text = f"İ😀 {generate_text(20, 0, 'cc')} “GROBNIK” {generate_text(20, 1)}, Quäxling! {generate_text(5, 2)}"
    spans = (
        model.score(create_documents_df(spark, [(1, "thing"), (2, text)]))
        .collect()[1]
        .spans
    )
    assert [text[start:end] for start, end in spans] == ["GROBNIK", "Quäxling"]


def test_drop_toxic_preserves_edge_case_rows_and_all_columns(spark, model):
    clean = with_edge_case_rows([generate_text(30, n) for n in range(3)])
    filtered = model.drop_toxic(
        create_documents_df(spark, [*clean, (0, toxic_text(40, 0))])
    )
    assert collect_rows(filtered) == collect_rows(create_documents_df(spark, clean))


def test_learns_multiword_spans_from_tagged_tokens(spark):
    sequences = [
        ([*words(8, n), "sour", "turnip"], [False] * 8 + [True] * 2) for n in range(40)
    ]
    sequences += [(["sour", *words(8, n), "turnip"], [False] * 10) for n in range(40)]
    sequences += [(None, None), ([], []), ([None], [None])]
    tagged = spark.createDataFrame(
        sequences, "tokens array<string>, tags array<boolean>"
    )
    documents = create_documents_df(
        spark, [(1, "a sour turnip it is"), (2, "sour is a turnip")]
    )
    toxic_row, clean_row = (
        ToxicityModel.from_tagged_tokens(tagged).score(documents).collect()
    )
    assert [tuple(span) for span in toxic_row.spans] == [
        (2, 13)
    ] and not clean_row.spans
    assert toxic_row.score > THRESHOLD > clean_row.score


def test_untrained_model_flags_no_documents(spark):
    empty = create_documents_df(spark, [])
    untrained = ToxicityModel.fit(
        empty, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert untrained.score(empty).count() == 0
    documents = create_documents_df(spark, [(1, toxic_text(9, 0)), (2, None)])
    assert untrained.drop_toxic(documents).count() == 2
