"""Check passage deduplication against a brute-force index of all word windows."""

import random
import re
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from samefirm.llm.sparse_suffixes import find_minimisers
from samefirm.llm.suffix_dedup import SuffixDedup
from tests.compare import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    nulls_last_key,
    generate_text,
    words,
)


def brute_force(rows, window_size):
    word_matches = {
        row: list(re.finditer("([^ \t-\r]+)[ \t-\r]*", row[1] or "")) for row in rows
    }
    window_index = defaultdict(list)
    for row in sorted(word_matches, key=lambda row: nulls_last_key(row[0])):
        tokens = [word[1] for word in word_matches[row]]
        for start in range(len(tokens) - window_size + 1):
            window_index[tuple(tokens[start : start + window_size])].append(
                (row, start)
            )
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for occurrences in window_index.values():
        for n, (row, start) in enumerate(occurrences if len(occurrences) > 1 else []):
            repeated[row].update(range(start, start + window_size))
            removed[row].update(range(start, start + window_size) if n else [])

    def build_spans(row, marked):
        runs = groupby(enumerate(word_matches[row]), lambda word: word[0] in marked)
        runs = [[word for _, word in run] for is_marked, run in runs if is_marked]
        return [{"start": run[0].start(), "end": run[-1].end(1)} for run in runs]

    for row in rows:
        indent = re.match("[ \t-\r]*", row[1] or "")[0]
        deduped_text = "".join(
            word[0] for n, word in enumerate(word_matches[row]) if n not in removed[row]
        )
        word_counts = len(word_matches[row]), len(repeated[row]), len(removed[row])
        spans = build_spans(row, repeated[row]), build_spans(row, removed[row])
        yield row[0], *word_counts, *spans, indent + deduped_text


def edge_case_rows():
    """Build rows with overlapping excerpts near the minimum length, repeats and a very long text."""
    rng = random.Random(0)
    source = words(400, "source", "cc")
    texts = []
    for n in range(80):
        start = rng.randrange(340)
        excerpt = source[start : start + rng.randint(45, 70)]
        tokens = (
            words(rng.randrange(40), n)
            + excerpt
            + words(rng.randrange(40), -n - 1, "bb")
        )
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in tokens)
        )
    for length in (49, 50, 51):
        texts += [
            generate_text(length, length + 100),
            f"  before {generate_text(length, length + 100)} after",
        ]
    texts += [
        "la " * 200,
        "to fro " * 80,
        f"{generate_text(60, 'twice')} and {generate_text(60, 'twice')}",
    ]
    texts += [generate_text(30_000, "long"), " ".join(words(30_000, "long")[29_900:])]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    duplicate_row = (500, generate_text(80, "same"))
    duplicate_id_row = (0, generate_text(80, "other"))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        rows[5],
        duplicate_id_row,
        (None, texts[3]),
    ]


@pytest.mark.parametrize(
    "dedup",
    [SuffixDedup(), SuffixDedup(crowded_above=4), SuffixDedup(7, crowded_above=12)],
)
def test_passages_match_brute_force(spark, no_broadcast, dedup):
    rows = edge_case_rows()
    assert_rows(
        dedup.apply(create_documents_df(spark, rows)),
        brute_force(rows, dedup.min_words),
    )


def test_minimisers_are_sparse_and_leftmost():
    values = np.random.default_rng(0).integers(1 << 32, size=20_000, dtype=np.uint64)
    values[100:200] = 7
    positions = find_minimisers(values, 32)
    assert positions.tolist() == [
        n + values[n : n + 32].argmin() for n in range(len(values) - 31)
    ]
    assert len(set(positions)) < len(values) / 14


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_input_without_a_full_window(spark, rows):
    assert_rows(
        SuffixDedup().apply(create_documents_df(spark, rows)), brute_force(rows, 50)
    )
