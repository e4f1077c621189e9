"""Test string similarity measures and rule-based scoring."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefirm.columns import FEATURES
from samefirm.functions.scores import RULE_WEIGHTS, resolve_weights
from samefirm.functions.similarity import (
    exact_match,
    jaro_winkler,
    jaro_winkler_batch,
    token_jaccard,
)
from samefirm.operators.scoring import score_with_rules, select_matches
from tests.brute_force import text
from tests.compare import assert_rows

short_texts = st.text("aab c🌿\x00", max_size=25)


def run_jaro_winkler_batch(pairs):
    return jaro_winkler_batch(
        *(pa.array(side, pa.string()) for side in zip(*pairs))
    ).to_pylist()


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(short_texts, short_texts), min_size=1, max_size=6))
def test_jaro_winkler_matches_brute_force(pairs):
    assert run_jaro_winkler_batch(pairs) == pytest.approx(
        [text.jaro_winkler(*pair) for pair in pairs]
    )


def test_jaro_winkler_does_not_truncate_long_texts_or_large_batches():
    pairs = [
        ("near the gate " * 200 + "x", "gate the near " * 210),
        *[("martha", "marhta")] * 5000,
    ]
    assert run_jaro_winkler_batch(pairs) == pytest.approx(
        [text.jaro_winkler(*pair) for pair in pairs]
    )


def test_jaro_winkler_is_consistent_in_mixed_length_batches():
    rng = random.Random(0)

    def generate_text():
        length = rng.choice([0, 1, 2, 9, 64, 127, 128, 129, 200])
        return "".join(rng.choices("abc déक🌿", k=length))

    pairs = [(generate_text(), generate_text()) for _ in range(400)]
    assert run_jaro_winkler_batch(pairs) == pytest.approx(
        [text.jaro_winkler(*pair) for pair in pairs]
    )
    assert run_jaro_winkler_batch(pairs) == [
        run_jaro_winkler_batch([pair])[0] for pair in pairs
    ]


def test_similarity_measures_on_known_examples(spark):
    examples = [
        ("martha", "marhta", 0.961111, 0.0, 0.0),
        ("dixon", "dicksonx", 0.813333, 0.0, 0.0),
        ("abcxxxxx", "abcyyyyy", 0.583333, 0.0, 0.0),
        ("a b b", "b c", 0.511111, 1 / 3, 0.0),
        ("x", "x", 1.0, 1.0, 1.0),
        ("x", "", 0.0, 0.0, None),
        ("x", None, 0.0, 0.0, None),
        ("", "", 0.0, 0.0, None),
    ]
    df = spark.createDataFrame(
        [example[:2] for example in examples], "a string, b string"
    )
    measures = (
        measure("a", "b") for measure in (jaro_winkler, token_jaccard, exact_match)
    )
    assert_rows(df.select("a", "b", *measures), examples, tolerance=1e-6)


def test_rule_score_and_threshold(spark):
    schema = ", ".join(["name string", *(f"{feature} double" for feature in FEATURES)])
    feature_values = {"all": 1.0, "none": 0.0, "unknown": None}
    df = spark.createDataFrame(
        [(name, *[value] * 9) for name, value in feature_values.items()], schema
    )
    expected = [("all", 0.999590), ("none", 0.004070), ("unknown", 0.004070)]
    assert_rows(score_with_rules(df).drop(*FEATURES), expected, tolerance=1e-6)
    assert (
        select_matches(score_with_rules(df, {"name_jw": 1}), threshold=0.5).count() == 3
    )


def test_custom_weights_replace_all_defaults():
    assert resolve_weights({}) == resolve_weights({"bias": None}) == RULE_WEIGHTS
    assert resolve_weights({"addr_jw": 2}) == dict.fromkeys(RULE_WEIGHTS, 0) | {
        "addr_jw": 2
    }
    with pytest.raises(ValueError, match="adr_jw"):
        resolve_weights({"adr_jw": 2})
