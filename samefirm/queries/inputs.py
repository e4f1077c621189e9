"""Queries that load, validate and profile the input data."""

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import ANCHOR, ANCHOR_SOURCE, ID, PAIR, POOL_SOURCES
from samefirm.operators import audits, labels, profiling, records, splits
from samefirm.plans.ingest import Delivery, load_deliveries
from samefirm.queries.dataset import ALL_SOURCES, UNLABELLED, Dataset
from samefirm.workspace import new_scratch_path


def _load_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    lines = Dataset(spark, data_dir).table("source_file_lines")
    return load_deliveries(spark, lines, new_scratch_path(spark, "delivery"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered files into records, handling quoting and missing-value markers."""
    return _load_delivery(spark, data_dir).records


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input lines that cannot be loaded, each with its rejection reason."""
    return _load_delivery(spark, data_dir).quarantine


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated set of true matches for each anchor in the label file."""
    return labels.collect_truth_sets(Dataset(spark, data_dir).truth)


def audit_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that are invalid or unreachable by blocking."""
    dataset = Dataset(spark, data_dir, fields=[])
    return audits.audit_truth(dataset.truth, dataset.corpus)


def find_candidate_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids for which the proposed candidate file fails format validation."""
    dataset = Dataset(spark, data_dir)
    anchors, *pool_sources = dataset.sources
    pool_df = records.union_all_sources(dict(zip(POOL_SOURCES, pool_sources)))
    return audits.validate_candidate_lists(dataset.candidate_file, anchors, pool_df)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both pool sources, tagging each record with its source."""
    return Dataset(spark, data_dir).records(*POOL_SOURCES)


def country_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search space size for each country that has anchors."""
    return profiling.profile_country_partitions(
        Dataset(spark, data_dir).normalized(*ALL_SOURCES)
    )


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage of the linkage fields by source and country."""
    raw_df = records.union_all_sources(Dataset(spark, data_dir).raw(*ALL_SOURCES))
    record_counts = raw_df.groupBy(*raw_df.columns).count()
    return profiling.profile_field_coverage(
        records.normalize_records(record_counts), copies="count"
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the selectivity of each possible blocking key in the pool."""
    return profiling.profile_key_selectivity(
        Dataset(spark, data_dir).normalized(*POOL_SOURCES)
    )


def frequent_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's top name tokens in the unlabelled pool, such as unlisted suffixes."""
    pool = Dataset(spark, data_dir, UNLABELLED).normalized(*POOL_SOURCES)
    return profiling.find_frequent_name_tokens(pool)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every anchor with a flag for the 20% holdout used to validate blocking."""
    anchors = Dataset(spark, data_dir).raw(ANCHOR_SOURCE)[ANCHOR_SOURCE]
    return splits.holdout_split(anchors.select(ID))


def development_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the development sample's anchors with their true matches, or null if unlabelled."""
    sample = splits.take_development_sample(
        holdout_split(spark, data_dir).where("is_holdout")
    )
    anchors = sample.selectExpr(f"{ID} AS {ANCHOR}")
    truth = Dataset(spark, data_dir).truth.join(anchors, ANCHOR, "left_semi")
    return anchors.join(labels.collect_truth_sets(truth), ANCHOR, "left")


def grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable proposed pairs into training and validation sets, grouped by anchor."""
    return splits.grouped_split(Dataset(spark, data_dir, fields=[]).pairs.select(*PAIR))
