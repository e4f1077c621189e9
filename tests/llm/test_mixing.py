"""Tests for temperature sampling: exponent selection, per-source quotas and sample order."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, length
from xxhash import xxh64_intdigest

from samefirm.llm.mixing import TemperatureSampler
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import create_documents_df, generate_text

SOURCES = ["hot"] * 1_500 + ["middling"] * 300 + [None] * 120 + ["tiny"] * 40
ROWS = [
    (n, generate_text(1 + n % 19, n), "aa", source) for n, source in enumerate(SOURCES)
]
ROWS += [
    ROWS[0],
    (None, "no id", None, "hot"),
    (-1, None, None, "hot"),
    (-2, " ", None, "blank"),
]
TOKENS_BY_SOURCE = Counter()
for _, text, _, source in ROWS:
    TOKENS_BY_SOURCE += Counter({source: len((text or "").split())})


def weights_at(exponent):
    total = sum(tokens**exponent for tokens in TOKENS_BY_SOURCE.values())
    return {
        source: tokens**exponent / total for source, tokens in TOKENS_BY_SOURCE.items()
    }


def entropy_at(exponent):
    return -sum(
        w * math.log(w, len(TOKENS_BY_SOURCE)) for w in weights_at(exponent).values()
    )


def spark_hash(*values):
    """Compute Spark's ``xxhash64`` of strings and NumPy integers (bit width affects the hash)."""
    state = 42
    for value in filter(lambda value: value is not None, values):
        data = value.encode() if isinstance(value, str) else value.tobytes()
        state = xxh64_intdigest(data, state)
    return np.uint64(state).view(np.int64)


def brute_force(rows, sampler):
    """Yield the expected samples for each source and epoch. Input rows must be distinct."""
    seed = np.int32(sampler.seed)
    sources = defaultdict(list)
    for doc_id, text, _, source in rows:
        if n_words := len(re.findall("[^ \t-\r]+", text or "")):
            row_hash = spark_hash(
                seed, doc_id if doc_id is None else np.int64(doc_id), text
            )
            sources[source].append((row_hash, n_words, doc_id))
    sizes = np.array(
        [sum(n_words for _, n_words, _ in docs) for docs in sources.values()]
    )
    budget = sampler.budget_share * sizes.sum()
    low = 0.0
    high = 1.0

    def evaluate_exponent(exponent):
        weights = sizes**exponent / (sizes**exponent).sum()
        meets_target = -weights @ np.log(weights) >= sampler.target_entropy * math.log(
            len(sizes)
        )
        return (
            weights,
            meets_target,
            (weights * budget / sizes).max() > sampler.max_epochs,
        )

    for _ in range(20):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if any(evaluate_exponent(middle)[1:]) else (low, middle)
        )
    exponent = high if evaluate_exponent(high)[1] or evaluate_exponent(low)[2] else low

    for (source, docs), size, weight in zip(
        sources.items(), sizes, evaluate_exponent(exponent)[0].tolist()
    ):
        quota, n_blocks, start = (
            round(weight * budget),
            -(-size // sampler.block_tokens),
            0,
        )
        for epoch in np.arange(1 + (quota - 1) // size, dtype=np.int32):
            block_keys = (
                spark_hash(seed, spark_hash(source), epoch, row[0] % n_blocks)
                for row in docs
            )
            row_keys = (spark_hash(row[0], epoch) for row in docs)
            for *_, (_, n_words, doc_id) in sorted(zip(block_keys, row_keys, docs)):
                if (progress := (start + n_words / 2) / quota) <= 1:
                    yield doc_id, source, n_words, int(
                        epoch
                    ), start, progress, weight, exponent
                start += n_words


@pytest.mark.parametrize(
    "settings", [{"target_entropy": 0.9}, {"max_epochs": 1.5, "seed": 3}]
)
def test_samples_match_brute_force(spark, settings):
    sampler = TemperatureSampler(block_tokens=150, **settings)
    rows = ROWS[1:]
    samples_df = sampler.schedule(
        create_documents_df(spark, rows), columns=["doc_id", "source"]
    )
    assert_rows(
        samples_df.select("document.*", *samples_df.columns[1:]),
        brute_force(rows, sampler),
    )


def collect_samples(spark, sampler):
    samples_df = sampler.schedule(create_documents_df(spark, ROWS))
    return samples_df.select(
        "document.doc_id", "document.source", *samples_df.columns[1:]
    ).collect()


def test_schedule_meets_entropy_target_and_source_quotas(spark):
    sampler = TemperatureSampler(
        1.0, target_entropy=0.9, max_epochs=10, block_tokens=150
    )
    samples = collect_samples(spark, sampler)
    exponent = samples[0].exponent
    assert entropy_at(exponent) >= 0.9 > entropy_at(exponent + 1e-5)

    by_source = defaultdict(list)
    for sample in sorted(samples, key=lambda sample: sample.start):
        by_source[sample.source].append(sample)
    for source, weight in weights_at(exponent).items():
        source_samples, quota = by_source[source], weight * TOKENS_BY_SOURCE.total()
        ends = [sample.start + sample.n_tokens for sample in source_samples]
        assert [sample.start for sample in source_samples] == [0, *ends[:-1]]
        assert abs(ends[-1] - quota) <= 10 and source_samples[
            0
        ].weight == pytest.approx(weight)
        all_ids = Counter(
            row[0] for row in ROWS if row[3] == source and (row[1] or "").strip()
        )
        for epoch in range(source_samples[-1].epoch + 1):
            sampled_ids = Counter(
                sample.doc_id for sample in source_samples if sample.epoch == epoch
            )
            assert (
                sampled_ids == all_ids
                if epoch < source_samples[-1].epoch
                else sampled_ids <= all_ids
            )

    first, second = (
        [s.doc_id for s in by_source["tiny"] if s.epoch == n] for n in range(2)
    )
    assert first != second and sorted(first) == sorted(second)
    early_counts = Counter(sample.source for sample in samples if sample.progress < 0.3)
    assert early_counts["hot"] / early_counts.total() == pytest.approx(
        weights_at(exponent)["hot"], abs=0.05
    )


def test_max_epochs_overrides_entropy_target(spark):
    samples = collect_samples(
        spark, TemperatureSampler(1.0, target_entropy=1.0, max_epochs=2)
    )
    epochs = (
        weights_at(samples[0].exponent)["tiny"]
        * TOKENS_BY_SOURCE.total()
        / TOKENS_BY_SOURCE["tiny"]
    )
    assert 1.999 < epochs <= 2 and max(sample.epoch for sample in samples) == 1


def test_samples_depend_on_seed_but_not_join_strategy(spark, no_broadcast):
    sampler = TemperatureSampler(target_entropy=0, block_tokens=150)
    baseline, shuffle_joined, reseeded = (
        Counter(
            (sample.doc_id, sample.start)
            for sample in collect_samples(spark, replace(sampler, **overrides))
        )
        for overrides in ({}, {"broadcast_sources": 2}, {"seed": 1})
    )
    assert baseline == shuffle_joined != reseeded


def test_mix_preserves_columns_and_uses_no_python_udfs(spark):
    docs_df = create_documents_df(
        spark, [(1, generate_text(100_000, 0), "aa", "only"), (2, "b", None, "only")]
    )
    mixed_df = TemperatureSampler(budget_share=2).mix(docs_df, tokens=length("text"))
    assert Counter(collect_rows(mixed_df)) == Counter(collect_rows(docs_df) * 2)
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        word in plan for word in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_heavily_duplicated_rows_are_distributed_across_blocks(
    spark, set_conf, threshold
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = [(n, generate_text(5, n), "aa", "only") for n in range(1_000)]
    rows += [(None, "said again", lang, "only") for lang in ("aa", "aa", None)] * 200
    docs_df = create_documents_df(spark, rows).withColumn(
        "tags", expr("map('lang', lang)")
    )
    samples = (
        TemperatureSampler(1.0, block_tokens=100)
        .schedule(docs_df)
        .orderBy("start")
        .collect()
    )

    assert Counter(sample.document[:4] for sample in samples) == Counter(rows)
    assert [sample.start for sample in samples[1:]] == [
        s.start + s.n_tokens for s in samples[:-1]
    ]
    for offset in range(0, len(samples), 400):
        assert (
            100
            < sum(s.document.doc_id is None for s in samples[offset : offset + 400])
            < 200
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_returns_no_samples(spark, rows):
    assert TemperatureSampler().mix(create_documents_df(spark, rows)).count() == 0


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        TemperatureSampler(budget_share=3, max_epochs=2)
