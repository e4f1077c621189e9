"""Seeded, exact-size splits that depend only on the ids, not on row order or partitioning."""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, md5, substring, when

from samefirm.columns import ANCHOR, ID
from samefirm.workspace import checkpoint

HOLDOUT_FRACTION = 0.2
SEED = 42
SAMPLE_SIZE = 500

SIDE = "side"
TRAIN = "train"
VALIDATION = "validation"

# Hex digits of the hash resolved per pass, giving at most 4,096 histogram buckets.
_DIGITS_PER_PASS = 3


def holdout_split(
    anchors: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_holdout``, true for ``fraction`` of the anchors, rounded down but at least one."""
    ratio = _to_exact_fraction(fraction)
    is_holdout = _build_lowest_hash_filter(
        anchors.select(ID), lambda n: max(1, math.floor(n * ratio)), seed
    )
    return anchors.withColumn("is_holdout", is_holdout)


def grouped_split(
    pairs: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add each pair's ``side``: validation for ``fraction`` of the anchors, rounded up, else train.

    All pairs of an anchor go to the same split, which prevents leakage into training.
    """
    ratio = _to_exact_fraction(fraction)
    is_validation = _build_lowest_hash_filter(
        pairs.select(ANCHOR), lambda n: math.ceil(n * ratio), seed
    )
    return pairs.withColumn(SIDE, when(is_validation, VALIDATION).otherwise(TRAIN))


def take_development_sample(anchors: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Return the ``size`` anchors with the smallest ids, for a cheap trial before a full run."""
    return anchors.orderBy(ID).limit(size)


def _to_exact_fraction(fraction: float) -> Fraction:
    if not 0 < fraction < 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")
    return Fraction(str(fraction))


def _build_lowest_hash_filter(
    ids: DataFrame, sample_size_fn: Callable[[int], int], seed: int
) -> Column:
    """Build a filter for the ``sample_size_fn(n)`` of n distinct ids with the lowest hashes.

    Ranking would need a global sort. Instead, histograms of increasingly long hash prefixes narrow
    down the cutoff by a factor of 4,096 per pass. The result is a simple comparison with that
    cutoff, so it can be applied to any table with the id column, without a join.
    """
    ids = checkpoint(ids.distinct())
    (id_column,) = ids.columns
    hash_key = concat(md5(concat(lit(f"{seed}:"), id_column)), id_column)
    cutoff, prefix_length, remaining = "", 0, None
    while True:
        prefix_length += _DIGITS_PER_PASS
        prefix = substring(hash_key, 1, prefix_length)
        histogram = sorted(
            ids.where(hash_key.startswith(cutoff)).groupBy(prefix).count().collect()
        )
        if not histogram:
            return lit(False)
        if remaining is None:
            remaining = sample_size_fn(sum(count for _, count in histogram))
        for cutoff, count in histogram:
            if count >= remaining:
                break
            remaining -= count
        if count == remaining or len(cutoff) < prefix_length:
            return prefix <= cutoff
