"""How a learned matcher fares in a country that it was not trained on.

Every country needs a logistic matcher fitted on all the others. Fitting them one by one would
take some hundred passes over the pairs per country. Newton's method needs about ten, and each
pass here serves a whole lot of countries at once.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr

from samefirm.columns import COUNTRY, FEATURES, LABEL
from samefirm.functions.literals import literal
from samefirm.functions.scores import (
    RULE_WEIGHTS,
    WEIGHT_NAMES,
    round_score,
    logistic_score,
)
from samefirm.operators.quality import confusion_counts, with_pair_metrics
from samefirm.workspace import checkpoint

COUNTRIES_PER_BATCH = 256
NEWTON_STEPS = 100
# Fitting stops once no objective can fall by more than this share of its value.
TOLERANCE = 1e-9

_N_WEIGHTS = len(WEIGHT_NAMES)
_PENALTY_MASK = np.array([name in FEATURES for name in WEIGHT_NAMES], float)


def evaluate_unseen_countries(
    labelled: DataFrame, threshold: float, countries_per_lot: int = COUNTRIES_PER_BATCH
) -> DataFrame:
    """Per country, the pair-level F0.5 of the rule score and of a matcher that never saw it.

    ``model_f05`` is null where the other countries' pairs lack either label.
    """
    pairs = checkpoint(labelled.select(COUNTRY, LABEL, *FEATURES).fillna(0.0, FEATURES))
    all_pairs, all_positive = pairs.selectExpr(
        "count(*)", f"count_if({LABEL} = 1)"
    ).first()
    countries = checkpoint(
        _evaluate_by_country(pairs, logistic_score(RULE_WEIGHTS), threshold).selectExpr(
            COUNTRY,
            "n_pairs",
            "tp + fn AS n_positive",
            f"{all_pairs} - n_pairs AS n_train",
            "f05 AS rule_f05",
        )
    )
    trainable = countries.selectExpr(
        COUNTRY,
        f"{all_positive} - n_positive AS positive",
        "n_train - positive AS negative",
    ).where("positive > 0 AND negative > 0")

    tested = countries.selectExpr(COUNTRY, "rule_f05 AS model_f05").limit(0)
    for lot in batched(trainable.toLocalIterator(), countries_per_lot):
        models = fit_leave_one_country_out(pairs, lot)
        weights = literal(models, "map<string, map<string, double>>")[col(COUNTRY)]
        own = pairs.where(col(COUNTRY).isin(*models)).withColumn("weights", weights)
        quality = _evaluate_by_country(own, logistic_score(col("weights")), threshold)
        tested = tested.union(quality.select(COUNTRY, "f05"))
    return countries.join(tested, COUNTRY, "left")


def _evaluate_by_country(
    pairs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    counts = {"n_pairs": "count(*)"} | confusion_counts("predicted")
    return with_pair_metrics(
        pairs.withColumn("predicted", round_score(score) >= threshold)
        .groupBy(COUNTRY)
        .agg(*(expr(sql).alias(name) for name, sql in counts.items()))
    )


def fit_leave_one_country_out(
    pairs: DataFrame, lot: Sequence[Row]
) -> dict[str, dict[str, float]]:
    """The class-balanced logistic weights of the pairs outside each country of ``lot``.

    ``lot`` holds each country with the number of true and of false pairs outside it. A step that
    overshoots is halved, so no objective ever rises.
    """
    countries = [country for country, _, _ in lot]
    counts = np.array([(negative, positive) for _, positive, negative in lot], float)
    class_weights = counts.sum(axis=1, keepdims=True) / (2 * counts)

    weights, step = np.zeros((2, len(lot), _N_WEIGHTS))
    lowest, gain = np.full((2, len(lot)), np.inf)
    for _ in range(NEWTON_STEPS):
        trial = weights + step
        objective, gradient, hessian = _compute_loss_and_derivatives(
            pairs, countries, class_weights, trial
        )
        better = objective <= lowest
        newton = -np.linalg.solve(hessian[better], gradient[better, :, None])[:, :, 0]
        step, gain = step / 2, gain / 2
        weights[better], lowest[better], step[better] = (
            trial[better],
            objective[better],
            newton,
        )
        gain[better] = -(newton * gradient[better]).sum(axis=1)
        if (gain <= TOLERANCE * lowest).all():
            break
    return {
        name: dict(zip(WEIGHT_NAMES, row))
        for name, row in zip(countries, weights.tolist())
    }


def _compute_loss_and_derivatives(
    pairs: DataFrame,
    countries: list[str],
    class_weights: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Objective, gradient and Hessian of each model: 111 numbers apiece, summed by the cluster."""
    task = partial(_compute_partial_loss_terms, countries, class_weights, weights)
    terms = (
        pairs.mapInArrow(task, "term bigint, value double").groupBy("term").sum("value")
    )
    sums = np.array([value for _, value in sorted(terms.collect())]).reshape(
        len(countries), -1
    )
    loss, gradient, hessian = np.split(sums, [1, 1 + _N_WEIGHTS], axis=1)
    return (
        loss[:, 0] + weights**2 @ _PENALTY_MASK / 2,
        gradient + weights * _PENALTY_MASK,
        hessian.reshape(-1, _N_WEIGHTS, _N_WEIGHTS) + np.diag(_PENALTY_MASK),
    )


def _compute_partial_loss_terms(
    countries: list[str],
    class_weights: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((len(countries), 1 + _N_WEIGHTS + _N_WEIGHTS**2))
    for batch in batches:
        x = np.stack(
            [*(batch[name].to_numpy() for name in FEATURES), np.ones(len(batch))]
        )
        label = batch[LABEL].to_numpy()
        own_model = (
            pc.index_in(batch[COUNTRY], pa.array(countries)).fill_null(-1).to_numpy()
        )
        for model, total in enumerate(sums):
            weight = class_weights[model, label] * (own_model != model)
            z = weights[model] @ x
            softplus = np.logaddexp(0, z)
            p = np.exp(z - softplus)
            total[0] += weight @ (softplus - label * z)
            total[1 : 1 + _N_WEIGHTS] += x @ (weight * (p - label))
            total[1 + _N_WEIGHTS :] += (x * (weight * p * (1 - p)) @ x.T).ravel()
    yield pa.record_batch({"term": np.arange(sums.size), "value": sums.ravel()})
