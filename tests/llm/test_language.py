"""Tests for GRU gradients and language identification on unseen text."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from samefirm.llm.gru import PADDING, ByteGru
from samefirm.llm.language import LanguageModel
from tests.compare import assert_rows
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(40, n, lang), lang) for n in range(60) for lang in SYLLABLES
    ]
    rows += [(None, "unlabelled", None), (1, None, "aa"), (2, "123", "digits")]
    return LanguageModel.fit(create_documents_df(spark, rows), steps=120)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(array.astype(float) for array in ByteGru.untrained(3, 4, rng)))
    windows = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    windows[4:, :2] = PADDING

    def compute_loss(weights):
        label_probs = weights.probabilities(windows)[:, labels, np.arange(6)]
        return -np.log(label_probs[windows != PADDING]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_padding_does_not_affect_probabilities():
    network = ByteGru.untrained(2, 4, np.random.default_rng(0))
    windows = np.array([[1], [2], [3], [PADDING], [PADDING]])
    padded = network.probabilities(windows)
    assert (
        np.allclose(padded[:3], network.probabilities(windows[:3]))
        and not padded[3:].any()
    )


def naive_mean_probabilities(network, text):
    """Compute mean language probabilities byte by byte over the full text, without windowing."""

    def iter_logits(direction, symbols):
        state = np.zeros(network.inputs.shape[2])
        recurrent = network.recurrent[:, direction]
        for symbol in symbols:
            x_proj = network.inputs[:, symbol + 257 * direction]
            h_proj = state @ recurrent
            reset, update = 1 / (1 + np.exp(-2 * (x_proj[:2] + h_proj[:2])))
            state = update * state + (1 - update) * np.tanh(
                x_proj[2] + reset * h_proj[2]
            )
            yield network.outputs[direction] @ state

    symbols = text.encode().lower()
    logits = np.add([*iter_logits(0, symbols)], [*iter_logits(1, symbols[::-1])][::-1])
    exp_logits = np.exp(logits + network.bias.T)
    return (exp_logits / exp_logits.sum(axis=1, keepdims=True)).mean(axis=0)


@pytest.mark.parametrize("guess_bytes", [1, 96])
def test_batched_windows_match_sequential_inference(
    spark, model, monkeypatch, guess_bytes
):
    monkeypatch.setattr("samefirm.llm.language._GUESS_BYTES", guess_bytes)
    mixed = " ".join(
        generate_text(1 + n % 7, n, "aa bb cc".split()[n % 3]) for n in range(200)
    )
    texts = [
        mixed,
        mixed.upper()[:900],
        "x",
        "1 " * 192,
        "thing" + " " * 3_000,
        "ß" * 2_000,
    ]
    results = model.identify(create_documents_df(spark, enumerate(texts))).collect()
    for text, result in zip(texts, results, strict=True):
        pooled = [result.probabilities[lang] for lang in model.languages]
        assert pooled == pytest.approx(
            naive_mean_probabilities(model.network, text), abs=2e-4
        )


def test_training_covers_end_of_long_text(spark):
    rows = [
        (0, "1 " * 50_000 + generate_text(2_000, 0, lang), lang) for lang in SYLLABLES
    ]
    fitted_model = LanguageModel.fit(create_documents_df(spark, rows), steps=60)
    test_rows = [(n, generate_text(30, n, lang)) for n, lang in enumerate(SYLLABLES)]
    predictions_df = fitted_model.identify(create_documents_df(spark, test_rows))
    assert_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(SYLLABLES))


def test_per_language_accuracy_is_robust_to_duplicate_training_text(
    spark, shared_tables
):
    docs_df = spark.read.parquet(f"{shared_tables}/sf0.01/documents.parquet")
    train_df, test_df = (docs_df.where(f"doc_id % 3 {op} 1") for op in ("!=", "="))
    duplicates_df = spark.range(10**6, 2 * 10**6).selectExpr(
        "id", "'Accept all cookies.'", "'en'"
    )
    fitted_model = LanguageModel.fit(
        train_df.select("doc_id", "text", "lang").union(duplicates_df)
    )
    predictions_df = (
        fitted_model.identify(test_df)
        .join(test_df, "doc_id")
        .where("lang_pred != 'und'")
    )
    accuracies = (
        predictions_df.groupBy("lang").agg(expr("avg(int(lang_pred = lang))")).collect()
    )
    assert len(accuracies) == 4 and min(accuracy for _, accuracy in accuracies) > 0.98


def test_identifies_language_of_unseen_texts(spark, model):
    expected = list(SYLLABLES) * 50
    rows = [
        (n, generate_text(3 + n % 40, 1_000 + n, lang), "misleading")
        for n, lang in enumerate(expected)
    ]
    predictions_df = model.identify(create_documents_df(spark, rows))
    assert_rows(predictions_df.select("doc_id", "lang_pred"), enumerate(expected))


def test_scores_every_byte_of_long_multilingual_text(spark, model):
    prefix = generate_text(20_000, 0, "aa")
    suffix = generate_text(40_000, 0, "cc")
    docs_df = create_documents_df(spark, [(1, prefix + suffix)])
    result = model.identify(docs_df, with_byte_labels=True).first()
    expected = [0] * len(prefix.encode()) + [2] * len(suffix.encode())
    assert model.languages == ("aa", "bb", "cc") and result.lang_pred == "cc"
    assert np.mean(np.array(result.byte_labels) == expected) > 0.99
    assert result.probabilities["aa"] == pytest.approx(
        expected.count(0) / len(expected), abs=0.02
    )


def test_returns_one_result_per_edge_case_row(spark, model):
    rows = with_edge_case_rows(["thing", "12 + 34 😀", "да"])
    results = model.identify(create_documents_df(spark, rows)).collect()
    for (doc_id, text), result in zip(rows, results, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert result.doc_id == doc_id and (result.lang_pred != "und") == has_letter
        assert 0 < result.score <= 1 if has_letter else result.score == 0


def test_untrained_model_predicts_undetermined(spark):
    untrained = LanguageModel.fit(create_documents_df(spark, []))
    assert untrained.identify(create_documents_df(spark, [])).count() == 0
    predictions_df = untrained.identify(
        create_documents_df(spark, [(1, "thing"), (2, None)])
    )
    assert_rows(
        predictions_df.drop("probabilities"), [(1, "und", 0.0), (2, "und", 0.0)]
    )
