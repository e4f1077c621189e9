"""Tests for the repetition rules against brute-force n-gram counting."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest

from samefirm.llm.repetition import RepetitionRules
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import create_documents_df, generate_text, with_edge_case_rows


def split_words(text):
    return re.findall("[^ \t-\r]+", text)


def brute_force(doc_id, text, rules):
    text = text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    n_chars = len("".join(words))
    repeated_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_repeated_ngram_words(size, include_first):
        positions = {}
        for start in range(len(words) - size + 1):
            positions.setdefault(tuple(words[start : start + size]), []).append(start)
        starts = (
            pos
            for matches in positions.values()
            if matches[1:]
            for pos in matches[not include_first :]
        )
        return [
            words[n] for n in {pos + offset for pos in starts for offset in range(size)}
        ]

    def char_fraction(selected_words):
        return len("".join(selected_words)) / max(n_chars, 1)

    n_repeat_words = len(find_repeated_ngram_words(3, include_first=True))
    line_fraction = char_fraction(split_words(" ".join(repeated_lines)))
    ngram_fractions = [
        (size, char_fraction(find_repeated_ngram_words(size, False)))
        for size in rules.ngram_limits
    ]
    base_failures = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.repeat_percent * len(words),
    }
    failures = base_failures | {"repeated_lines": line_fraction > rules.line_limit}
    failures |= {
        f"repeated_{n}_grams": fraction > rules.ngram_limits[n]
        for n, fraction in ngram_fractions
    }
    failed_rules = list(filter(failures.get, failures))
    counts = (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text)),
        len(repeated_lines),
    )
    flags = any(base_failures.values()), not failed_rules
    return (
        doc_id,
        *counts,
        n_repeat_words,
        *flags,
        line_fraction,
        ngram_fractions,
        failed_rules,
    )


def edge_case_texts():
    rng = random.Random(0)
    repeated_line = generate_text(12, "refrain", "cc")
    fragments = ["a", "b", "A", "é😀", "#<", " ", " ", "\n", "\n", "\r\n", "\t", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(200)]
    texts += [
        f"{generate_text(n, n)}\n{repeated_line}\n{generate_text(9, -n)}\n{repeated_line}"
        for n in range(20, 200, 9)
    ]
    unique = [f"w{n}" for n in range(50)]
    boundary_cases = (
        unique[:49],
        unique,
        unique[:45] + unique[:15],
        unique[:44] + unique[:15],
    )
    texts += map(" ".join, boundary_cases)
    return [
        *texts,
        "a b c",
        "a b c",
        "la " * 50_000,
        generate_text(150_000, 1),
        "x" * 3_000_000,
    ]


@pytest.mark.parametrize(
    "rules", [RepetitionRules(), RepetitionRules(0, 90, 0.5, {4: 0.3, 1: 0.9})]
)
def test_metrics_and_flags_match_brute_force(spark, rules):
    rows = with_edge_case_rows(edge_case_texts())
    expected = [brute_force(*row, rules) for row in rows]
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert_rows(rules.assess(create_documents_df(spark, rows)), expected)


def test_filter_preserves_columns_and_computes_metrics_once_without_shuffle(spark):
    rules = RepetitionRules()
    rows = with_edge_case_rows(edge_case_texts())
    filtered_df = rules.drop_repetitive(create_documents_df(spark, rows))
    expected = [row for row in rows if brute_force(*row, rules)[7]]
    assert collect_rows(filtered_df) == collect_rows(
        create_documents_df(spark, expected)
    )
    for df in (filtered_df, rules.assess(create_documents_df(spark, rows))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("over_slices(") == 1


def find_repeated_spans(text, sizes):
    word_spans, repeated, seen = [], set(), set()
    for line in re.finditer("[^\n]+", text):
        line_spans = [
            word.span()
            for word in re.compile("[^ \t-\r]+").finditer(text, *line.span())
        ]
        repeated.update(line_spans if line[0] in seen else ())
        seen.add(line[0])
        word_spans += line_spans
    words = [text[start:end] for start, end in word_spans]
    for size in sizes:
        for pos, ngram in enumerate(zip(*(words[offset:] for offset in range(size)))):
            repeated.update(word_spans[pos : pos + size] if ngram in seen else ())
            seen.add(ngram)
    runs = (
        list(run)
        for is_repeated, run in groupby(word_spans, repeated.__contains__)
        if is_repeated
    )
    return [{"start": run[0][0], "end": run[-1][1]} for run in runs]


def test_repeated_spans_match_brute_force(spark):
    rules = RepetitionRules()
    rows = with_edge_case_rows(edge_case_texts())
    expected = [
        (doc_id, find_repeated_spans(text or "", rules.ngram_limits))
        for doc_id, text in rows
    ]
    assert_rows(rules.locate(create_documents_df(spark, rows)), expected)
    assert_rows(rules.locate(create_documents_df(spark, [(1, None)])), [(1, [])])


def test_empty_input_returns_no_rows(spark):
    assert RepetitionRules().assess(create_documents_df(spark, [])).collect() == []
    assert RepetitionRules().locate(create_documents_df(spark, [])).collect() == []
