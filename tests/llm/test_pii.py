"""Tests for PII detection against reference regexes. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql.functions import xxhash64

from samefirm.llm.boosting import fit_boosted_trees
from samefirm.llm.pii import PiiDetector
from samefirm.llm.pii_candidates import GENERATORS, generate_pii_candidates
from samefirm.llm.pii_examples import (
    generate_synthetic_examples,
    generate_examples_from_documents,
)
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, generate_text, with_edge_case_rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_validated_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(generate_synthetic_examples(spark))


def test_validated_spans_match_brute_force(spark, detector, no_broadcast):
    parts = [
        "a@b.c",
        "x_y@example.org",
        "10.0.0.255",
        "1.2.3.256",
        "0000000000001.2.3.4",
    ]
    parts += [
        "4111111111111111",
        "4111-1111 1111-1111",
        "+1 (555) 010-9999",
        "+49301234567",
    ]
    parts += [*" .-@_+)\n", " ", " ", "é😀", "word", "7", "42"]
    rng = random.Random(0)
    rows = with_edge_case_rows(["".join(rng.choices(parts, k=12)) for _ in range(600)])
    actual = Counter(
        (
            row.doc_id,
            frozenset((s.kind, s.start, s.end) for s in row.spans if s.is_certain),
        )
        for row in detector.detect(create_documents_df(spark, rows)).collect()
    )
    assert actual == Counter(
        (doc_id, frozenset(find_validated_spans(text))) for doc_id, text in rows
    )


def test_redacts_ambiguous_spans_based_on_format_and_context(spark, detector):
    redactions = {
        "😀 Write to ann [at] example [dot] org today": "😀 Write to <EMAIL> today",
        "Please call 5550109999.": "Please call <PHONE>.",
        "we are on (555) 010-9999, or +1 555 010 9999": "we are on <PHONE>, or <PHONE>",
        "seen at 2001:db8::8a2e:370 and 10.0.0.1": "seen at <IP> and <IP>",
        "both 4111111111111111 5500005555555559 work": "both <CARD> <CARD> work",
        "my Amex 3782 822463 10005": "my Amex <CARD>",
        "4111111111111111@example.com, a@b.c": "<EMAIL>, <EMAIL>",
        "JANE [AT] EXAMPLE [DOT] COM": "<EMAIL>",
    }
    non_pii = [
        "Order 5550109999 was sent on 2024-05-17 at 12:30:45",
        "and 4111111111111112 more",
    ]
    non_pii += [
        "Tell me why 4294967296 overflows",
        "pay 1700000000000 yen",
        "3c:22:fb:9a:10:e4",
    ]
    cases = [*redactions.items(), *zip(non_pii, non_pii), (None, "")]
    result_df = detector.detect(
        create_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert [row.redacted for row in sorted(result_df.collect())] == [
        expected for _, expected in cases
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_span_selection_from_scored_candidates_matches_brute_force(spark, detector):
    parts = [
        "call",
        "Visa",
        "order",
        "5550109999",
        "(555) 010-9999",
        "+1 555 010 9999",
        "é",
        "7",
    ]
    parts += [
        "4111 1111 1111 1111",
        "3782 822463 10005",
        "a@b.org",
        "b at c dot de",
        "fe80::1",
    ]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(parts, k=6)) for _ in range(400)]
    docs_df = create_documents_df(spark, enumerate(texts))
    probability_expr = f"if(is_certain, 1, {detector.probability}) AS probability"
    scored_df = generate_pii_candidates(
        docs_df.selectExpr("doc_id AS key", "text")
    ).selectExpr("*", probability_expr)
    candidates = scored_df.collect()
    assert sorted((c.key, c.generator, c.start, c.end) for c in candidates) == [
        (key, generator_id, *match.span())
        for key, text in enumerate(texts)
        for generator_id, generator in enumerate(GENERATORS)
        if not generator.hints or any(hint in text for hint in generator.hints)
        for match in regex.finditer(generator.pattern, text, regex.ASCII)
    ]

    def is_suppressed_by(span, other):
        is_contained = (
            other.key == span.key
            and other.start <= span.start
            and span.end <= other.end
        )
        ranks = [
            (c.start - c.end, -c.is_certain, -c.probability, c.kind, c)
            for c in (other, span)
        ]
        return is_contained and not span.is_certain and ranks[0] < ranks[1]

    accepted = [
        c for c in candidates if c.probability >= min(1, detector.thresholds[c.kind])
    ]
    expected = [
        c[:4]
        for c in accepted
        if not any(is_suppressed_by(c, other) for other in accepted)
    ]
    assert sum(c.is_certain for c in accepted) < len(expected) < len(accepted)
    spans_df = detector.detect(docs_df).selectExpr("doc_id", "inline(spans)")
    assert_rows(spans_df.select("doc_id", "kind", "start", "end"), expected)


def test_generated_examples_use_corpus_words_as_context(spark):
    docs_df = create_documents_df(
        spark, [(1, "7 über die alte Brücke gehen"), (None, None)]
    )
    examples_df = generate_examples_from_documents(docs_df)
    assert examples_df.where("NOT startswith(text, 'über die alte Brücke')").isEmpty()


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, per_format=8, seed=1)
    examples_df = examples_df.withColumn("doc_id", xxhash64("text"))
    expected, actual = (
        {
            (row.doc_id, s.kind, s.start, s.end)
            for row in df.collect()
            for s in row.spans
        }
        for df in (examples_df, detector.detect(examples_df))
    )
    assert len(expected & actual) >= 0.97 * max(len(expected), len(actual))


def test_handles_very_long_words_numbers_and_lists(spark, detector):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "1" * 200_000,
        "a@b" + ".c" * 100_000,
    ]
    texts += ["é a@b.c" * 20_000, generate_text(100_000, 0) + " 10.0.0.1"]
    results = sorted(
        detector.detect(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert [len(row.spans) for row in results] == [0, 0, 0, 1, 20_000, 1]
    assert results[4].redacted == "é <EMAIL>" * 20_000


def test_untrained_detector_finds_only_validated_spans(spark):
    untrained = PiiDetector.fit(generate_synthetic_examples(spark, per_format=0))
    assert untrained.detect(create_documents_df(spark, [])).count() == 0
    docs_df = create_documents_df(spark, [(1, "call 555-010-9999 or a@b.c")])
    assert untrained.detect(docs_df).first().redacted == "call 555-010-9999 or <EMAIL>"


def test_boosted_trees_learn_feature_interaction_and_run_as_sql(spark):
    features = np.random.default_rng(0).integers(10, size=(500, 2))
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 6)
    margin_expr = fit_boosted_trees(features, labels, ["a", "b"], n_trees=10, depth=2)
    scored_df = spark.createDataFrame(features.tolist(), "a int, b int").selectExpr(
        f"{margin_expr} > 0"
    )
    assert [row[0] for row in scored_df.collect()] == labels.tolist()
