"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from samefirm.functions.ragged import Ragged
from samefirm.llm.documents import staged
from samefirm.llm.jaccard_join import JaccardJoin
from samefirm.llm.prefixes import generate_prefix_signatures
from samefirm.llm.words import mix
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    nulls_last_key,
    generate_text,
    with_edge_case_rows,
    words,
)


def shingles(text, width):
    tokens = re.findall(b"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(1, len(tokens) - width + 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force(rows, threshold, width):
    sets = [shingles(text, width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    return [
        (
            row[0],
            len(shingle_set),
            min((rows[n][0] for n in group), key=nulls_last_key),
            len(group),
        )
        for row, shingle_set, group in zip(rows, sets, groups)
    ]


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = [f"edit{rng.randrange(5)}"]
    return edited


def edge_case_texts():
    """Return clusters and chains near the threshold, boilerplate-heavy texts and short texts."""
    rng, texts = random.Random(0), []
    for cluster_id, length in enumerate([8, 20, 37, 70, 135, 300]):
        original = words(length, cluster_id)
        texts += [
            apply_random_edits(original, rng.randint(0, 2 + length // 25), rng)
            for _ in range(30)
        ]
    chain = words(200, "chain")
    texts += [chain[start : start + 60] for start in range(0, 140, 7)]
    texts += [words(70, "passage") + words(n % 30, n) for n in range(60)]
    texts += [
        words(40_000, "long"),
        apply_random_edits(words(40_000, "long"), 300, rng),
    ]
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    short_texts = [
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
        "la " * 9,
        "la " * 5,
        "la " * 4,
    ]
    return [*map(" ".join, texts), *exactly_at_threshold, *short_texts]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(frequent_from=(3, 12)),
        JaccardJoin(0.4, 2, frequent_from=(8,)),
    ],
)
def test_components_match_brute_force(spark, no_broadcast, join):
    rows = with_edge_case_rows(edge_case_texts())
    expected = brute_force(rows, Fraction(str(join.threshold)), join.shingle_words)
    assert_rows(
        join.components(create_documents_df(spark, rows)).drop("kept", "text_hash"),
        expected,
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 10), Fraction(1)])
def test_similar_sets_share_a_signature_within_size_bounds(threshold):
    rng = random.Random(1)
    sets = [
        {token for token in range(size) if rng.random() < fraction} or {0}
        for size in (2, 9, 17, 34, 40, 70, 140)
        for fraction in (0.8, 0.9, 0.97) * 12
    ]
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    sizes = np.array([len(token_set) for token_set in sets])
    classes = 1 + (tokens >= 2) + (tokens >= 12)
    max_sizes = defaultdict(dict)
    hashed = Ragged.from_lengths(sizes, mix(tokens.astype(np.uint64) + np.uint64(1)))
    for batch in generate_prefix_signatures(hashed, classes, sizes, threshold, 3):
        for row, signature, max_size in zip(*(column.tolist() for column in batch)):
            max_sizes[row][signature] = max(max_size, max_sizes[row].get(signature, 0))

    for a, b in combinations(range(len(sets)), 2):
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            common = max_sizes[a].keys() & max_sizes[b].keys()
            assert any(
                max_sizes[a][key] >= sizes[b] and max_sizes[b][key] >= sizes[a]
                for key in common
            )


def test_signature_count_is_linear_for_large_set_of_frequent_tokens():
    size = 50_000
    tokens = Ragged(np.array([0, size]), mix(np.arange(size, dtype=np.uint64)))
    batches = generate_prefix_signatures(
        tokens, np.full(size, 3), np.array([size]), Fraction(3, 4), 3
    )
    assert sum(len(signatures.values) for signatures in batches) < 3 * size


@pytest.fixture
def n_rows(monkeypatch):
    """Record the row counts of the join's intermediate tables, keyed by label."""
    row_counts = Counter()

    def stage_and_count(df, label):
        staged_df = staged(df, label)
        row_counts[label] += staged_df.count()
        return staged_df

    for module in ("jaccard_join", "overlaps"):
        monkeypatch.setattr(f"samefirm.llm.{module}.staged", stage_and_count)
    return row_counts


def boilerplate_pages(n_pages):
    """Generate pages that each sample 8 of 40 shared paragraphs."""
    rng = random.Random(0)
    paragraphs = [generate_text(50, n) for n in range(40)]
    return ["\n".join(sorted(rng.sample(paragraphs, 8))) for _ in range(n_pages)]


def test_bitmap_filter_prunes_candidates_with_shared_boilerplate(spark, n_rows):
    pages = boilerplate_pages(600)
    rows = list(enumerate(pages + [page.rpartition("\n")[0] for page in pages[:50]]))
    components_df = JaccardJoin().components(create_documents_df(spark, rows))
    assert_rows(components_df.drop("kept", "text_hash"), brute_force(rows, 0.75, 5))
    assert n_rows["candidates"] < 3 * len(rows) and n_rows["needed-sets"] < 5 * len(
        rows
    )


def test_large_components_do_not_generate_all_pairs(spark, n_rows):
    # The two templates match each other, but near-duplicates of one do not match the other.
    templates = [words(218, "template")[start : start + 194] for start in (0, 24)]
    texts = [
        base + [f"copy{n}-{k}" for k in range(9)]
        for n, base in enumerate(templates * 300)
    ]
    texts += templates
    below_threshold = [
        words(104, "passage") + [f"own{n}-{k}" for k in range(20)] for n in range(300)
    ]
    docs_df = create_documents_df(
        spark, enumerate(map(" ".join, texts + below_threshold))
    )
    sizes = Counter(
        row.component_size for row in JaccardJoin().components(docs_df).collect()
    )
    assert sizes == {602: 602, 1: 300} and n_rows["candidates"] < 4 * 902


def test_dedup_keeps_one_document_per_component(spark):
    text = generate_text(100, 0)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, [*rows, (3, generate_text(100, 1))])
    deduped_df = JaccardJoin().drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [rows[1], (4, None), (5, ""), (3, generate_text(100, 1))]
    assert Counter(row[:2] for row in collect_rows(deduped_df)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(create_documents_df(spark, [])).count() == 0
