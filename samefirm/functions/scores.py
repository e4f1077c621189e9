"""The rule-based match score, and the rounding applied before any scores are compared."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, zeroifnull

from samefirm.columns import FEATURES, RANK_DECIMALS, SCORE

BIAS = "bias"
WEIGHT_NAMES = [*FEATURES, BIAS]

# Feature weights for the rule-based score. The two name keys have low weights because unrelated
# businesses with a common name share them; address and full-text similarity distinguish those.
RULE_WEIGHTS = {
    "name_jw": 2.5,
    "name_token_jaccard": 1.0,
    "addr_jw": 2.0,
    "addr_token_jaccard": 2.5,
    "phonetic_match": 0.3,
    "sorted_key_match": 0.5,
    "postal_match": 2.0,
    "state_match": 0.5,
    "tfidf_cosine": 2.0,
    BIAS: -5.5,
}

Weights = Mapping[str, float | None]


def resolve_weights(weights: Weights | None) -> dict[str, float]:
    """Return all ten weights, falling back to the defaults only if none are provided.

    Provided weights replace the defaults entirely, so any omitted weight is 0.
    """
    provided = {
        name: value for name, value in (weights or {}).items() if value is not None
    }
    unknown = sorted(provided.keys() - set(WEIGHT_NAMES))
    if unknown:
        raise ValueError(f"unknown weights {unknown}; choose among {WEIGHT_NAMES}")
    return {
        name: float((provided or RULE_WEIGHTS).get(name, 0)) for name in WEIGHT_NAMES
    }


def logistic_score(weights: Mapping[str, float] | Column) -> Column:
    """Apply the logistic function to the weighted sum of features, treating nulls as 0.

    ``weights`` is a complete mapping, or a struct column with a field for each weight.
    """
    logit = lit(weights[BIAS])
    for name in FEATURES:
        logit += zeroifnull(name) * weights[name]
    return 1 / (1 + exp(-logit))


def matcher_features() -> dict[str, Column]:
    """Return the feature columns a learned matcher uses for both training and scoring.

    Nulls become 0. Values are rounded so that trees cannot split on floating-point noise.
    """
    scale = f"1e{RANK_DECIMALS}"
    return {
        name: expr(f"rint(zeroifnull({name}) * {scale}) / {scale}") for name in FEATURES
    }


def round_score(score: Column | str = SCORE) -> Column:
    """Round a score so that floating-point noise does not affect ranking or thresholding."""
    return F.round(score, RANK_DECIMALS)
