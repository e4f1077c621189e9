"""Fellegi-Sunter agreement weights, estimated from unlabelled pairs by expectation-maximisation."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from samefirm.operators.features import AGREEMENT_FEATURES

ITERATIONS = 20
INITIAL_MATCH_RATE = 0.1
INITIAL_M_PROB = 0.9
INITIAL_U_PROB = 0.1
PROBABILITY_RANGE = (0.000001, 0.999999)


def estimate_agreement_weights(
    pairs: DataFrame,
    flags: Sequence[str] = AGREEMENT_FEATURES,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Estimate each flag's weights and agreement probability for matches (m) and non-matches (u).

    Flags are assumed conditionally independent, and nulls are treated as missing. Each flag is 1,
    0 or null, so one aggregation reduces any number of pairs to at most 3 ** len(flags) patterns
    (81 by default). The EM iterations need only the pattern counts.
    """
    patterns = np.array(pairs.groupBy(*flags).count().collect(), float).reshape(
        -1, len(flags) + 1
    )
    values = patterns[:, :-1]
    n_pairs = patterns[:, -1]
    agrees = values == 1
    is_observed = ~np.isnan(values)

    def likelihood(agree_prob: np.ndarray) -> np.ndarray:
        return np.where(agrees, agree_prob, 1 - agree_prob).prod(
            axis=1, where=is_observed
        )

    match_rate = np.array(INITIAL_MATCH_RATE)
    m = np.full(len(flags), INITIAL_M_PROB)
    u = np.full(len(flags), INITIAL_U_PROB)
    for _ in range(iterations):
        p_match, p_non_match = match_rate * likelihood(m), (
            1 - match_rate
        ) * likelihood(u)
        matches, non_matches = (
            n_pairs * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        match_rate = _clipped_ratio(matches.sum(), n_pairs.sum(), match_rate)
        m = _clipped_ratio(matches @ agrees, matches @ is_observed, m)
        u = _clipped_ratio(non_matches @ agrees, non_matches @ is_observed, u)

    columns = {
        "feature": list(flags),
        "n_known": (n_pairs @ is_observed).astype(np.int64),
        "m_prob": m,
        "u_prob": u,
        "agree_weight": np.log(m / u),
        "disagree_weight": np.log((1 - m) / (1 - u)),
        "match_share": np.full(len(flags), match_rate),
    }
    return pairs.sparkSession.createDataFrame(pa.table(columns))


def _clipped_ratio(
    numerator: np.ndarray, denominator: np.ndarray, default: np.ndarray
) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.array(default), where=denominator > 0
    ).clip(*PROBABILITY_RANGE)
