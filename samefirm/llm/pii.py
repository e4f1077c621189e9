"""Detection and redaction of email addresses, IP addresses, card numbers and phone numbers.

Well-formed values are matched by fixed rules and always redacted. All other candidates, such as
spelled-out addresses or national phone numbers, are scored by boosted trees. The trees are compiled
to a single SQL expression, so inference uses only DataFrame functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    format_string,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from samefirm.functions.literals import literal
from samefirm.llm.boosting import fit_boosted_trees, out_of_fold_margins
from samefirm.llm.documents import select_id_and_text, row_key, text_or_empty
from samefirm.llm.fitting import fit_logistic, sigmoid
from samefirm.llm.pii_candidates import FEATURES, KINDS, generate_pii_candidates
from samefirm.workspace import materialize

# Sentinel for a PII kind that cannot reach the target precision at any threshold.
UNREACHABLE_THRESHOLD = 2.0
FOLDS = 5


@dataclass(frozen=True)
class PiiDetector:
    """Detects PII using a calibrated ``probability`` SQL expression and a threshold per kind."""

    probability: str
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, labelled: DataFrame, precision: float = 0.98, max_candidates: int = 20_000
    ) -> "PiiDetector":
        """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

        The trees are fitted on at most ``max_candidates`` uncertain candidates and calibrated on
        out-of-fold margins. Folds are grouped by ``family`` if that column exists, and by text
        otherwise. Each kind gets the lowest threshold of at least 0.5 that meets the target
        ``precision``. A kind with no such threshold is detected only by the fixed rules.
        """
        family = F.hash("family" if "family" in labelled.columns else text_or_empty())
        key = struct(
            xxhash64(text_or_empty()).alias("id"), family.alias("family"), "spans"
        )
        matches_span = "s -> s.kind = kind AND s.start = start AND s.end = end"
        candidates = generate_pii_candidates(
            labelled.select(key.alias("key"), text_or_empty().alias("text"))
        )
        training_df = candidates.where("NOT is_certain").select(
            xxhash64("key.id", "generator", "start").alias("draw"),
            pmod("key.family", FOLDS),
            expr(f"exists(key.spans, {matches_span}) IS TRUE"),
            array_position(lit(list(KINDS)), col("kind")),
            *FEATURES,
        )
        rows = training_df.orderBy("draw").limit(max_candidates).collect()
        matrix = np.array(rows, np.int64).reshape(-1, 4 + len(FEATURES))
        (_, folds, labels, kinds), features = matrix.T[:4], matrix[:, 4:]

        margin_sql = fit_boosted_trees(features, labels, list(FEATURES))
        margins = out_of_fold_margins(features, labels, folds)
        slope, intercept = fit_logistic(margins, labels)
        probabilities = sigmoid(slope * margins + intercept)
        thresholds = {
            kind: _select_threshold(
                probabilities[kinds == n], labels[kinds == n], precision
            )
            for n, kind in enumerate(KINDS, 1)
        }
        return cls(
            f"1 / (1 + exp(-({slope}D * ({margin_sql}) + {intercept}D)))", thresholds
        )

    def detect(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id``, detected ``spans`` and ``redacted`` text of every row.

        A span has ``start`` and ``end`` (exclusive) in code points, ``kind``, ``is_certain`` and
        ``probability``. Spans with ``is_certain`` are always kept, even if they overlap; others are
        dropped if contained in another span. Spans in the text are replaced with tags such as
        ``<EMAIL>``. Null text is treated as empty and has no spans, and duplicate rows get
        identical results.
        """
        texts = select_id_and_text(documents).withColumn("key", row_key())
        probability = when(col("is_certain"), 1.0).otherwise(expr(self.probability))
        scored = (
            generate_pii_candidates(texts)
            .withColumn("probability", probability)
            .drop(*FEATURES)
        )
        threshold = literal(dict(self.thresholds), "map<string, double>")[col("kind")]
        is_selected = col("is_certain") | (col("probability") >= threshold)

        preceding = (
            Window.partitionBy("key")
            .orderBy(
                "start", desc("end"), desc("is_certain"), desc("probability"), "kind"
            )
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        covered_end = coalesce(
            F.max(when(is_selected, col("end"))).over(preceding), lit(0)
        )
        should_keep = is_selected & (col("is_certain") | (col("end") > col("covered")))
        span = struct("start", "end", "kind", "is_certain", "probability", "covered")
        detections = (
            scored.withColumn("covered", covered_end)
            .groupBy("key")
            .agg(sort_array(collect_list(when(should_keep, span))).alias("found"))
        )
        spans = coalesce("found", array())
        return texts.join(materialize(detections, "pii-spans"), "key", "left").select(
            "doc_id",
            transform(spans, lambda span: span.dropFields("covered")).alias("spans"),
            when(size(spans) > 0, _redact_spans(spans))
            .otherwise(col("text"))
            .alias("redacted"),
        )


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target ``precision``."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= precision:
            return float(threshold)
    return UNREACHABLE_THRESHOLD


def _redact_spans(spans: Column) -> Column:
    """Replace each span in the text with a tag, skipping spans fully ``covered`` by earlier ones.

    The text is split into characters once, since each substring call would scan from the start.
    """

    def redact(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = greatest(end - start, lit(0)).cast("int")
            return array_join(F.slice(characters, start.cast("int") + 1, length), "")

        def render_span(span: Column) -> Column:
            tag = format_string("<%s>", upper(span["kind"]))
            return concat(slice_text(span["covered"], span["start"]), tag)

        uncovered_spans = F.filter(spans, lambda span: span["end"] > span["covered"])
        suffix = slice_text(array_max(spans["end"]), size(characters))
        return concat(array_join(transform(uncovered_spans, render_span), ""), suffix)

    return transform(array(split("text", "")), redact)[0]
