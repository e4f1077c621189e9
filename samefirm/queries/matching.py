"""Queries for candidate pair features, scores, matches and their downstream outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import (
    ANCHOR,
    CANDIDATE_LIST,
    COUNTRY,
    FEATURES,
    MATCH_LIST,
    PAIR,
    POOL_SOURCES,
    SCORE,
    SOURCE,
)
from samefirm.operators import assignment, clusters, pairs
from samefirm.operators.features import AGREEMENT_FEATURES, COSINE, get_required_fields
from samefirm.operators.scoring import select_matches
from samefirm.plans.master_data import build_master_table
from samefirm.queries.dataset import Dataset
from samefirm.sources import inputs, outputs
from samefirm.workspace import checkpoint, new_scratch_path

MATCH_CAP = 3


def _select_pair_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    dataset = Dataset(spark, data_dir, fields=get_required_fields(features))
    return dataset.compared(features).select(*PAIR, *features)


def build_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each proposed pair to the name, address and country of both records."""
    fields = ["name_core", "addr_norm"]
    dataset = Dataset(spark, data_dir, fields=fields)
    field_columns = [
        f"{side}_{field}" for side in ("s1", "cand") for field in (*fields, COUNTRY)
    ]
    pairs_df = pairs.build_pairs(dataset.candidate_file, dataset.corpus, fields)
    return pairs_df.select(*PAIR, *field_columns, "usable")


def pair_jaro_winkler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaro-Winkler similarity of each pair's names and addresses."""
    return _select_pair_features(spark, data_dir, ["name_jw", "addr_jw"])


def pair_token_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token Jaccard similarity of each pair's names and addresses."""
    return _select_pair_features(
        spark, data_dir, ["name_token_jaccard", "addr_token_jaccard"]
    )


def pair_key_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pair agrees on its name keys, postal code and state; null if unknown."""
    return _select_pair_features(spark, data_dir, AGREEMENT_FEATURES)


def pair_tfidf_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's TF-IDF cosine similarity, with n-gram weights from the full pool."""
    dataset = Dataset(spark, data_dir, fields=get_required_fields([COSINE]))
    return dataset.compared([COSINE]).select(*PAIR, SOURCE, COSINE)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine similarity features for each pair."""
    return _select_pair_features(spark, data_dir, FEATURES)


def score_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pair using manually weighted rules."""
    return Dataset(spark, data_dir).scored().select(*PAIR, SCORE)


def threshold_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose rule-based match probability is at least 0.5."""
    return select_matches(score_rules(spark, data_dir))


def cap_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three matches for each anchor."""
    top_matches = select_matches(score_rules(spark, data_dir), max_per_anchor=MATCH_CAP)
    return top_matches.select(*PAIR, "match_rank", SCORE)


def best_anchor_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best anchor for each matched pool record and report how ambiguous it is."""
    return assignment.select_best_anchor_per_record(threshold_matches(spark, data_dir))


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a one-to-one crosswalk between anchors and each pool source, highest scores first."""
    return assignment.assign_one_to_one(
        select_matches(Dataset(spark, data_dir).scored())
    )


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one business id to each connected component of the match graph."""
    dataset = Dataset(spark, data_dir)
    return clusters.cluster_entities(select_matches(dataset.scored()), dataset.corpus)


def golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table, with one golden record per resolved business."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "master-data")
    matches = _matched_pairs(dataset).toDF(ANCHOR, MATCH_LIST)
    return build_master_table(spark, dataset.sources, matches, output_dir)


def pool_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate pool records of the same business, whether or not it has an anchor."""
    return clusters.find_duplicate_groups(
        Dataset(spark, data_dir).normalized(*POOL_SOURCES)
    )


def _build_id_lists(dataset: Dataset, pairs_df: DataFrame, column: str) -> DataFrame:
    return pairs.collect_lists_per_anchor(
        dataset.corpus.anchors, {column: pairs_df}
    ).select(ANCHOR, column)


def _export_and_reload(dataset: Dataset, pairs_df: DataFrame, column: str) -> DataFrame:
    output_dir = new_scratch_path(dataset.spark, "export")
    outputs.write_results(dataset.corpus.anchors, {column: pairs_df}, output_dir)
    return inputs.load(
        dataset.spark, outputs.result_path(output_dir, column), [ANCHOR, column]
    )


def _matched_pairs(dataset: Dataset) -> DataFrame:
    return checkpoint(select_matches(dataset.scored()).select(*PAIR))


def candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the proposed file into exactly one sorted list of usable candidates per anchor."""
    dataset = Dataset(spark, data_dir, fields=[])
    return _build_id_lists(dataset, dataset.pairs, CANDIDATE_LIST)


def match_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every anchor with a sorted list of its matches with probability of at least 0.5."""
    dataset = Dataset(spark, data_dir)
    return _build_id_lists(dataset, _matched_pairs(dataset), MATCH_LIST)


def write_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export :func:`candidate_lists` as a candidate file and reload it as a downstream job would."""
    dataset = Dataset(spark, data_dir, fields=[])
    return _export_and_reload(dataset, dataset.pairs, CANDIDATE_LIST)


def write_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export :func:`match_lists` as a match file, in the label file format, and reload it."""
    dataset = Dataset(spark, data_dir)
    return _export_and_reload(dataset, _matched_pairs(dataset), MATCH_LIST)
