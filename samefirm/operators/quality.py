"""Precision, recall and F0.5 for pairs and clusters. F0.5 weights precision above recall."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    transform,
    try_divide,
)

from samefirm.columns import ANCHOR, CANDIDATE, COUNTRY, ID, LABEL, PAIR, SOURCE
from samefirm.functions.literals import literal
from samefirm.functions.scores import (
    WEIGHT_NAMES,
    round_score,
    resolve_weights,
    logistic_score,
)
from samefirm.functions.sweeps import sweep
from samefirm.operators.clusters import assign_clusters
from samefirm.operators.corpus import Corpus
from samefirm.operators.labels import aggregate_per_truth_entity, true_pairs
from samefirm.operators.pairs import attach_records
from samefirm.operators.scoring import DEFAULT_PROBABILITY_THRESHOLD
from samefirm.operators.totals import sum_by_country
from samefirm.workspace import checkpoint

SWEEP_PERCENTS = (30, 40, 50, 60, 70, 80)
TUNING_PERCENTS = tuple(range(5, 100, 5))
QUANTILE_PERCENTS = (5, 25, 50, 75, 95)
CURVE_STEPS = 10_000
PROFILES_PER_PASS = 1_000


def with_pair_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F0.5 from ``tp``, ``fp`` and ``fn``; null where undefined."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS pair_precision",
        "try_divide(tp, tp + fn) AS pair_recall",
        "if(tp > 0, try_divide(5 * tp, 5 * tp + 4 * fp + fn), NULL) AS f05",
    )


def confusion_counts(prediction_sql: str) -> dict[str, str]:
    """Build the ``tp``, ``fp`` and ``fn`` SQL aggregates for a predicate on labelled pairs."""
    return {
        "tp": f"count_if({prediction_sql} AND {LABEL} = 1)",
        "fp": f"count_if({prediction_sql} AND {LABEL} = 0)",
        "fn": f"count_if(NOT {prediction_sql} AND {LABEL} = 1)",
    }


def sweep_pair_thresholds(
    scored: DataFrame, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Compute pair-level metrics for labelled, scored pairs at each threshold.

    True pairs missed by blocking are not in the input, so this overestimates end-to-end recall.
    """
    counts = sweep(
        "threshold_pct", percents, **confusion_counts("score >= {value} / 100")
    )
    rounded = scored.select(round_score().alias("score"), LABEL)
    return with_pair_metrics(rounded.select(inline(counts)))


def _entity_f05_sql(prediction_sql: str) -> str:
    """Build the SQL for one ground-truth entity's F0.5, or 1 with no true or predicted matches."""
    tp = f"count_if({prediction_sql} AND is_true)"
    return f"coalesce(try_divide(5 * {tp}, count_if(is_true) + 4 * count_if({prediction_sql})), 1)"


def sweep_entity_thresholds(
    scored: DataFrame,
    ground_truth: DataFrame,
    score_cols: Mapping[str, str],
    percents: Sequence[int] = TUNING_PERCENTS,
) -> DataFrame:
    """Compute mean F0.5 over ground-truth entities at each threshold, counting blocking misses.

    ``score_cols`` maps each output column to the score column it evaluates. ``is_best`` marks the
    best threshold for the last entry, with ties going to the higher threshold.
    """
    rounded = (round_score(score).alias(name) for name, score in score_cols.items())
    f05_exprs = {
        name: _entity_f05_sql(name + " >= {value} / 100") for name in score_cols
    }
    entity_f05 = sweep("threshold_pct", percents, **f05_exprs).alias("f05")
    entities = aggregate_per_truth_entity(
        scored.select(*PAIR, *rounded), ground_truth, entity_f05
    )

    mean_exprs = {name: f"avg(f05[{{index}}].{name})" for name in score_cols}
    sweep_rows = sweep(
        "threshold_pct", percents, n_entities="count(*)", **mean_exprs
    ).alias("rows")
    target_metric = list(score_cols)[-1]
    sort_keys = transform(
        "rows", lambda row: struct(round_score(row[target_metric]), row.threshold_pct)
    )
    return (
        entities.agg(sweep_rows)
        .select(inline("rows"), array_max(sort_keys).threshold_pct.alias("best"))
        .withColumn("is_best", expr("threshold_pct = best"))
        .drop("best")
    )


def evaluate_matches(
    matches: DataFrame, anchors: DataFrame, ground_truth: DataFrame
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and mean F0.5 per country over the labelled anchors."""
    entities = aggregate_per_truth_entity(
        matches.select(*PAIR),
        ground_truth,
        expr("count_if(is_given AND is_true) AS tp"),
        expr("count_if(is_given AND NOT is_true) AS fp"),
        expr(_entity_f05_sql("is_given")).alias("f05"),
    )
    return (
        entities.join(anchors.select(col(ID).alias(ANCHOR), COUNTRY), ANCHOR)
        .groupBy(COUNTRY)
        .agg(
            expr("count(*) AS n_entities"),
            expr("sum(tp) AS tp"),
            expr("sum(fp) AS fp"),
            expr("sum(n_true - tp) AS fn"),
            expr("avg(f05) AS entity_f05"),
        )
    )


def evaluate_stages(
    candidates: DataFrame,
    matches: DataFrame,
    anchors: DataFrame,
    ground_truth: DataFrame,
) -> DataFrame:
    """Return one row of blocking and matching metrics, aggregated over all labelled anchors."""
    match_flags = matches.select(*PAIR, lit(True).alias("is_match"))
    entities = aggregate_per_truth_entity(
        candidates.select(*PAIR).join(match_flags, PAIR, "left"),
        ground_truth,
        expr("count_if(is_given) AS n_candidates"),
        expr("count_if(is_given AND is_true) AS n_found"),
        expr("count_if(is_match AND is_true) AS tp"),
        expr("count_if(is_match AND NOT is_true) AS fp"),
        expr("count_if(is_match IS NULL AND is_true) AS fn"),
        expr(_entity_f05_sql("is_match")).alias("f05"),
    )
    count_cols = ("n_candidates", "n_found", "tp", "fp", "fn")
    return entities.join(
        anchors.select(col(ID).alias(ANCHOR)), ANCHOR, "left_semi"
    ).selectExpr(
        *(f"zeroifnull(sum({name})) AS {name}" for name in count_cols),
        "avg(f05) AS entity_f05",
    )


def evaluate_clusters(
    clusters: DataFrame, corpus: Corpus, ground_truth: DataFrame
) -> DataFrame:
    """Evaluate the ``clusters`` of all records against the ground truth, per country and overall.

    Uses the B-cubed metrics (Bagga and Baldwin, 1998). A record's precision is the fraction of its
    predicted cluster that is in its true cluster, and its recall is the fraction of its true
    cluster that is in its predicted cluster. It is *overmerged* if precision is below 1 and *split*
    if recall is below 1. Only labelled records are evaluated: anchors with a ground-truth row, and
    pool records in a true pair.

    Records are counted by predicted and true cluster, so large clusters never expand into pairs.
    """
    records = corpus.anchors.unionByName(corpus.pool)
    true_edges = checkpoint(
        attach_records(checkpoint(true_pairs(ground_truth)), corpus, []).select(*PAIR)
    )
    labelled_anchors = corpus.anchors.select(ID).join(
        ground_truth.select(col(ANCHOR).alias(ID)).distinct(), ID
    )
    labelled_ids = labelled_anchors.union(
        true_edges.select(CANDIDATE).distinct()
    ).withColumn("labelled", lit(1))
    true_clusters = assign_clusters(records, true_edges)
    overlaps = (
        records.join(clusters.selectExpr(ID, "cluster_id", "cluster_size AS p"), ID)
        .join(
            true_clusters.selectExpr(ID, "cluster_id AS true_id", "cluster_size AS t"),
            ID,
        )
        .join(labelled_ids, ID, "left")
        .groupBy("cluster_id", "true_id", "p", "t", COUNTRY)
        .agg(count("*").alias("n_shared"), count("labelled").alias("n"))
        .withColumn(
            "s", F.sum("n_shared").over(Window.partitionBy("cluster_id", "true_id"))
        )
        .where("n > 0")
    )
    count_exprs = {
        "n_records": "n",
        "n_exact": "if(s = p AND s = t, n, 0)",
        "n_overmerged": "if(s < p, n, 0)",
        "n_split": "if(s < t, n, 0)",
    }
    totals = sum_by_country(
        checkpoint(overlaps), **count_exprs, p="s / p * n", r="s / t * n"
    )
    return totals.selectExpr(
        COUNTRY,
        *count_exprs,
        "try_divide(p, n_records) AS cluster_precision",
        "try_divide(r, n_records) AS cluster_recall",
        "try_divide(1.25 * p * r, (0.25 * p + r) * n_records) AS cluster_f05",
    )


def precision_recall_curve(scored: DataFrame, n_bins: int = CURVE_STEPS) -> DataFrame:
    """Compute precision and recall per pool source at the threshold of each non-empty score bin.

    Pairs are pre-aggregated per bin, so the cumulative sums cover at most one row per bin.
    """
    score_bin = (
        floor(round_score().cast("decimal(10, 9)") * n_bins)
        .cast("int")
        .alias("score_step")
    )
    source_window = Window.partitionBy(SOURCE)
    cumulative_window = source_window.orderBy(desc("score_step"))
    return (
        scored.groupBy(SOURCE, score_bin)
        .agg(count("*").alias("n_pairs"), F.sum(LABEL).alias("n_true"))
        .withColumn("tp", F.sum("n_true").over(cumulative_window))
        .withColumn("fp", F.sum("n_pairs").over(cumulative_window) - col("tp"))
        .withColumn("pair_precision", expr("tp / (tp + fp)"))
        .withColumn(
            "pair_recall", try_divide("tp", F.sum("n_true").over(source_window))
        )
        .drop("n_true")
    )


def compare_weight_profiles(
    labelled_pairs: DataFrame,
    profiles: DataFrame,
    threshold: float = DEFAULT_PROBABILITY_THRESHOLD,
    profiles_per_pass: int = PROFILES_PER_PASS,
) -> DataFrame:
    """Compute pair-level metrics of the rule-based score for each named weight profile.

    Profiles are embedded in the query plan as literals in bounded batches, one pass per batch.
    """
    weight_fields = ", ".join(f"{name}: double" for name in WEIGHT_NAMES)
    count_exprs = confusion_counts("predicted")
    partial_counts = profiles.selectExpr(
        "profile_name", *(f"0L AS {name}" for name in count_exprs)
    )
    for batch in batched(profiles.toLocalIterator(), profiles_per_pass):
        batch_profiles = [
            {"profile_name": row.profile_name}
            | resolve_weights({w: row[w] for w in WEIGHT_NAMES})
            for row in batch
        ]
        profile = explode(
            literal(
                batch_profiles, f"array<struct<profile_name: string, {weight_fields}>>"
            )
        )
        partial_counts = partial_counts.union(
            labelled_pairs.withColumn("profile", profile)
            .withColumn(
                "predicted", round_score(logistic_score(col("profile"))) >= threshold
            )
            .groupBy("profile.profile_name")
            .agg(*map(expr, count_exprs.values()))
        )
    sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
    return with_pair_metrics(partial_counts.groupBy("profile_name").agg(*sum_exprs))


def compute_feature_quantiles(
    labelled_pairs: DataFrame,
    feature_cols: Sequence[str],
    percents: Sequence[int] = QUANTILE_PERCENTS,
) -> DataFrame:
    """Compute approximate quantiles of each feature per label, to within 0.01% in rank."""
    probabilities = [percent / 100 for percent in percents]
    return (
        labelled_pairs.unpivot(LABEL, list(feature_cols), "feature", "value")
        .groupBy("feature", LABEL)
        .agg(
            count("*").alias("n_pairs"),
            percentile_approx("value", probabilities).alias("values"),
        )
        .select("*", explode(map_from_arrays(lit(list(percents)), "values")))
        .selectExpr(
            "feature", LABEL, "key AS pct", "n_pairs", "value AS quantile_value"
        )
    )
