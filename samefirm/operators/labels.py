"""Ground truth parsing and candidate pair labelling.

A *truth entity* is an id that has a row in the label file, even if its match list is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from samefirm.columns import ANCHOR, CANDIDATE, LABEL, MATCH_LIST, PAIR
from samefirm.functions.id_lists import collect_sorted_ids
from samefirm.operators.pairs import explode_lists
from samefirm.operators.totals import sum_by_country


def parse_truth(label_file: DataFrame) -> DataFrame:
    """Parse a label file into distinct true pairs, with a null candidate for each empty list.

    Rows for the same anchor are merged. The result is the ``truth`` input to other operators.
    """
    return explode_lists(label_file, MATCH_LIST).distinct()


def true_pairs(truth: DataFrame) -> DataFrame:
    """Return the true pairs, dropping the null placeholders for empty match lists."""
    return truth.where(col(CANDIDATE).isNotNull())


def collect_truth_sets(truth: DataFrame) -> DataFrame:
    """Return one row per truth entity, with a sorted array of its true match ids and their count."""
    return truth.groupBy(ANCHOR).agg(
        collect_sorted_ids(CANDIDATE).alias(MATCH_LIST),
        count(CANDIDATE).alias("n_matches"),
    )


def label_pairs(pairs: DataFrame, truth: DataFrame) -> DataFrame:
    """Add ``label``: 1 for true pairs and 0 otherwise, including pairs with an unlabelled anchor."""
    return pairs.join(truth.withColumn(LABEL, lit(1)), PAIR, "left").fillna({LABEL: 0})


def compute_label_balance(labelled: DataFrame) -> DataFrame:
    """Count total, positive and negative pairs, per country and overall."""
    return sum_by_country(
        labelled, n_pairs="1", n_positive=LABEL, n_negative=f"1 - {LABEL}"
    )


def aggregate_per_truth_entity(
    pairs: DataFrame, truth: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``n_true`` and ``aggregates`` per truth entity, over its true and input pairs.

    Aggregates can reference the ``is_true`` and ``is_given`` flags and the other columns of
    ``pairs``, which are null for true pairs missing from the input. Joining on the full pair key
    and partially aggregating before the shuffle avoids skew from anchors with very many pairs.
    """
    flagged_pairs = pairs.withColumn("is_given", lit(True))
    flagged_truth = truth.withColumn("listed", col(CANDIDATE).isNotNull())
    return (
        flagged_pairs.join(flagged_truth, PAIR, "full")
        .withColumn("is_true", col("listed"))
        .fillna(False, ["is_given", "is_true"])
        .groupBy(ANCHOR)
        .agg(expr("sum(int(listed)) AS n_true"), *aggregates)
        .where("n_true IS NOT NULL")
    )
