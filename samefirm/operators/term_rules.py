"""Mining of true matches for abbreviations and spelling variants that normalization misses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)

from samefirm.columns import ANCHOR
from samefirm.functions.text import tokens
from samefirm.operators.corpus import Corpus
from samefirm.operators.labels import true_pairs
from samefirm.operators.pairs import attach_records
from samefirm.workspace import checkpoint, materialize

MIN_ANCHORS = 3
# Maps each field that rules are suggested for to its normalized column.
RULE_FIELDS = {"name": "name_canon", "address": "addr_norm"}


def suggest_term_rules(
    corpus: Corpus, ground_truth: DataFrame, min_anchors: int = MIN_ANCHORS
) -> DataFrame:
    """Suggest rules per ``field`` mapping a pool record's ``term`` to its anchor's ``replacement``.

    A true pair supports a rule if each of its records has exactly one token that the other
    lacks, and neither token contains a digit. A rule needs support from ``min_anchors`` anchors.
    Its ``confidence`` is the fraction of true pairs containing the term that support it.
    """
    pairs = attach_records(
        checkpoint(true_pairs(ground_truth)), corpus, list(RULE_FIELDS.values())
    )
    field_tokens = [
        struct(
            lit(field).alias("field"),
            array_distinct(tokens(f"cand_{column}")).alias("written"),
            array_distinct(tokens(f"s1_{column}")).alias("meant"),
        )
        for field, column in RULE_FIELDS.items()
    ]
    token_diffs = pairs.select(ANCHOR, inline(array(*field_tokens))).select(
        ANCHOR,
        "field",
        "written",
        array_except("written", "meant").alias("terms"),
        array_except("meant", "written").alias("replacements"),
    )
    token_diffs = materialize(token_diffs, "token-differences")

    rules = (
        token_diffs.where("size(terms) = 1 AND size(replacements) = 1")
        .selectExpr(
            ANCHOR,
            "field",
            "get(terms, 0) AS term",
            "get(replacements, 0) AS replacement",
        )
        .where("term || replacement NOT RLIKE '[0-9]'")
        .groupBy("field", "term", "replacement")
        .agg(count("*").alias("n_pairs"), count_distinct(ANCHOR).alias("n_anchors"))
        .where(col("n_anchors") >= min_anchors)
    )
    by_term = token_diffs.select("field", explode("written").alias("term")).groupBy(
        "field", "term"
    )
    return rules.join(by_term.count(), ["field", "term"]).selectExpr(
        *rules.columns, "n_pairs / count AS confidence"
    )
