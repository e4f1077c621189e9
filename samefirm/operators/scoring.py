"""Compute match scores from pair features and select matches by score."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, struct, when

from samefirm.columns import ANCHOR, CANDIDATE, FEATURES, SCORE
from samefirm.functions.measures import Measure
from samefirm.functions.scores import (
    Weights,
    round_score,
    resolve_weights,
    logistic_score,
    matcher_features,
)
from samefirm.operators.corpus import Corpus
from samefirm.operators.features import (
    COMPARISONS,
    JARO_WINKLER_FEATURES,
    compare_pairs_with_fields,
)
from samefirm.operators.skew import top_n_per_group

DEFAULT_PROBABILITY_THRESHOLD = 0.5


def score_with_rules(
    features: DataFrame, weights: Weights | None = None, output_col: str = SCORE
) -> DataFrame:
    """Add the rule-based score, which uses manual weights and needs no training data."""
    return features.withColumn(output_col, logistic_score(resolve_weights(weights)))


def score_with_pruning(
    pairs: DataFrame,
    corpus: Corpus,
    weights: Weights | None,
    threshold: float,
    similarity: Measure,
) -> DataFrame:
    """Add the rule-based score to pairs that may reach ``threshold``; pruned pairs get null.

    String similarity costs more than all other features combined. Each pair is therefore first
    scored with best-case values for both similarities, which gives an upper bound. Pairs whose
    bound is below the threshold skip the comparison. ``similarity`` must return values in [0, 1].
    """
    weights = resolve_weights(weights)
    score = logistic_score(weights)
    similarity_exprs = {
        name: lit(float(weights[name] > 0)) for name in JARO_WINKLER_FEATURES
    }
    cheap_features = compare_pairs_with_fields(
        pairs, corpus, [name for name in FEATURES if name not in similarity_exprs]
    )
    flagged = cheap_features.withColumns(similarity_exprs).withColumn(
        "is_hopeful", round_score(score) >= threshold
    )

    def null_if_pruned(value: Column) -> Column:
        return when(col("is_hopeful"), value)

    for name in JARO_WINKLER_FEATURES:
        text_cols = [f"{prefix}_{COMPARISONS[name].field}" for prefix in ("s1", "cand")]
        flagged = flagged.withColumns(
            {text_col: null_if_pruned(col(text_col)) for text_col in text_cols}
        )
        similarity_exprs[name] = similarity(*text_cols)
    passthrough_cols = [column for column in pairs.columns if column not in FEATURES]
    return flagged.withColumns(similarity_exprs).select(
        *passthrough_cols, null_if_pruned(score).alias(SCORE)
    )


def score_with_matcher(
    features: DataFrame, matcher: PipelineModel, output_col: str = SCORE
) -> DataFrame:
    """Add the match probability from a trained matcher. Missing feature values are treated as 0.

    Accepts any fitted MLlib pipeline that reads the feature columns and adds ``probability``.
    """
    inputs = features.withColumn("given", struct("*")).withColumns(matcher_features())
    probability = vector_to_array("probability")[1]
    return matcher.transform(inputs).select("given.*", probability.alias(output_col))


def select_matches(
    scored: DataFrame,
    threshold: float = DEFAULT_PROBABILITY_THRESHOLD,
    max_per_anchor: int | None = None,
) -> DataFrame:
    """Return the pairs that score at least ``threshold``.

    With ``max_per_anchor``, keep only each anchor's top matches across both sources and add
    ``match_rank``. Ties are broken by ascending candidate id.
    """
    # Spark would push a plain filter below the feature projection and compute the features twice.
    passing_scores = F.filter(
        array(SCORE), lambda score: round_score(score) >= threshold
    )
    matches = scored.withColumn(SCORE, explode(passing_scores))
    if max_per_anchor is None:
        return matches
    order_by = [round_score().desc(), CANDIDATE]
    return top_n_per_group(matches, [ANCHOR], order_by, max_per_anchor, "match_rank")
