"""Test collocation mining against brute-force phrase counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from samefirm.llm import collocations, phrase_counts
from samefirm.llm.collocations import CollocationMiner, dice_score
from tests.compare import assert_rows
from tests.llm.corpora import create_documents_df, with_edge_case_rows


def brute_force(rows, miner):
    counts_by_lang = defaultdict(Counter)
    expected = []
    for _, text, lang, *_ in rows:
        lang_counts = counts_by_lang["und" if lang is None else lang]
        for segment in re.split(b"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(b"[^ \t]+", segment)
            lang_counts[()] += len(words)
            for size in range(1, miner.max_words + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(size))))
    for lang, counts in counts_by_lang.items():
        frequent = [
            phrase
            for phrase in counts
            if len(phrase) > 1 and counts[phrase] >= miner.min_count
        ]
        subsumed = {
            longer[start : start + size]
            for longer in frequent
            for size in range(2, len(longer))
            for start in range(len(longer) - size + 1)
            if 100 * counts[longer]
            >= miner.swallow_percent * counts[longer[start : start + size]]
        }
        ranked = []
        for phrase in set(frequent) - subsumed:
            splits = [
                (counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            ]
            scores = [
                2_000_000 * counts[phrase] // sum(split_counts)
                for split_counts in splits
            ]
            weakest_split = splits[scores.index(min(scores))]
            ranked.append(
                (-min(scores), -counts[phrase], b" ".join(phrase), *weakest_split)
            )
        for rank, (neg_score, neg_count, phrase, *split_counts) in enumerate(
            sorted(ranked)[: miner.top], 1
        ):
            expected.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split_counts,
                    counts[()],
                    -neg_score,
                )
            )
    return expected


def edge_case_rows():
    """Generate rows with 2-6 word idioms among random words, exact ties, repeats and a long text."""
    rng = random.Random(0)
    words = [f"w{n}" for n in range(60)] + [
        "É",
        "é",
        "😀",
        "\uffee",
        "a\x00",
        "Ab\xa0c",
    ]
    idioms = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(40)]
    separators = [" "] * 12 + [
        "\t",
        "  ",
        ". ",
        ",",
        "\n",
        "\x0b",
        " ?",
        ";",
        ":",
        "!",
        "\r",
    ]

    def generate_text(n_parts):
        parts = rng.choices(
            words + idioms, [1 / (1 + n % 30) for n in range(106)], k=n_parts
        )
        return "".join(
            rng.choice([part, part.upper()]) + rng.choice(separators) for part in parts
        )

    texts = [generate_text(rng.randrange(80)) for _ in range(400)] + [
        generate_text(40_000),
        "la " * 40,
    ]
    rows = [
        (*row, rng.choice(["aa", "aa", "", None, "und"]))
        for row in with_edge_case_rows(texts)
    ]
    tied_phrases = ". ".join(
        f"{word}x {word}y" + f" {word}z" * (n % 2) for n, word in enumerate(words)
    )
    return [*rows, *[(0, tied_phrases, "ties")] * 6, (1, "too few words", "rare")]


@pytest.mark.parametrize(
    "miner",
    [
        CollocationMiner(),
        CollocationMiner(top=7, min_count=5),
        CollocationMiner(top=40, min_count=3, max_words=5, swallow_percent=50),
        CollocationMiner(top=3, min_count=2, max_words=2),
    ],
)
def test_rankings_match_brute_force(spark, miner):
    rows = edge_case_rows()
    assert_rows(miner.mine(create_documents_df(spark, rows)), brute_force(rows, miner))


def test_rankings_unchanged_with_saturated_prefilter_and_no_broadcast(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "SIEVE_SLOTS", (4, 4))
    miner = CollocationMiner(top=7, min_count=5)
    rows = edge_case_rows()
    assert_rows(miner.mine(create_documents_df(spark, rows)), brute_force(rows, miner))


def test_bound_prunes_most_phrases_before_extension(spark, monkeypatch):
    row_counts = defaultdict(list)
    original_staged = collocations.staged

    def staged_spy(df, label):
        staged_df = original_staged(df, label)
        row_counts[label].append(staged_df.count())
        return staged_df

    monkeypatch.setattr(collocations, "staged", staged_spy)
    CollocationMiner(top=3, min_count=2).mine(
        create_documents_df(spark, edge_case_rows())
    )
    assert (
        sum(row_counts["growing"]) < row_counts["candidates"][0] / 10
        and len(row_counts["growing"]) < 5
    )


def test_dice_score_avoids_64_bit_overflow(spark):
    rows = [
        (4 * 10**18, 4 * 10**18, 4 * 10**18 + 1),
        (3 * 10**18, 9 * 10**18, 9 * 10**18),
    ]
    counts_df = spark.createDataFrame(rows, "a long, l long, r long")
    assert_rows(counts_df.select(dice_score("a", "l", "r")), [(999_999,), (333_333,)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, ".,")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert CollocationMiner().mine(create_documents_df(spark, rows)).collect() == []
