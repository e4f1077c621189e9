"""Normalization queries: each step on source 3 (the noisiest), and all steps on every source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from samefirm.columns import ANCHOR_SOURCE, COUNTRY, ID, POOL_SOURCES, TEXT
from samefirm.functions.text import clean, nfkc
from samefirm.operators import profiling, records, tfidf
from samefirm.operators.neighbours import replicate_anchors_per_source
from samefirm.queries.dataset import ALL_SOURCES, Dataset

NOISIEST_SOURCE = "S3"


def _transform_name_and_address(
    dataset: Dataset, transform: Callable[[Column], Column], suffix: str
) -> DataFrame:
    return dataset.records(NOISIEST_SOURCE).select(
        ID,
        transform(col("business_name")).alias(f"name_{suffix}"),
        transform(col("business_address")).alias(f"address_{suffix}"),
    )


def _fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return Dataset(spark, data_dir).normalized(NOISIEST_SOURCE).select(ID, *fields)


def unicode_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply NFKC to names and addresses so full-width letters and ligatures match plain forms."""
    return _transform_name_and_address(Dataset(spark, data_dir), nfkc, "nfkc")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize case, punctuation and whitespace in names and addresses."""
    return _transform_name_and_address(Dataset(spark, data_dir), clean, "clean")


def rewrite_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dataset's term rewrite rules, in order, to the cleaned names."""
    dataset = Dataset(spark, data_dir)
    names = dataset.records(NOISIEST_SOURCE).select(
        ID, clean(col("business_name")).alias("name_rewritten")
    )
    return records.rewrite_terms(names, "name_rewritten", dataset.table("term_rules"))


def canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand legal abbreviations in names."""
    return _fields(spark, data_dir, "name_canon")


def core_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip trailing legal suffixes from names."""
    return _fields(spark, data_dir, "name_core")


def normalize_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand street and locality abbreviations in addresses."""
    return _fields(spark, data_dir, "addr_norm")


def extract_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the postal code from each address using its country's format."""
    return _fields(spark, data_dir, COUNTRY, "postal_code")


def extract_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state in each address in the United States and India."""
    return _fields(spark, data_dir, COUNTRY, "state")


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized country label of each record."""
    return _fields(spark, data_dir, COUNTRY)


def sorted_token_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted-token blocking key, which ignores word order in names."""
    return _fields(spark, data_dir, "sorted_key")


def phonetic_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phonetic blocking key, which is shared by names that sound alike."""
    return _fields(spark, data_dir, "phonetic_key")


def phonetic_token_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every name token in the source with its phonetic code and frequency."""
    return profiling.profile_phonetic_codes(core_name(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all three sources with their normalized fields and blocking keys."""
    return Dataset(spark, data_dir).normalized(*ALL_SOURCES)


def char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the character 2- to 4-grams in each anchor's text."""
    return tfidf.char_ngrams(Dataset(spark, data_dir).normalized(ANCHOR_SOURCE))


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit TF-IDF per country and pool source, and return the n-gram vocabulary with weights."""
    return tfidf.TfidfModel.fit(
        Dataset(spark, data_dir).normalized(*POOL_SOURCES)
    ).vocabulary()


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anchor's L2-normalized TF-IDF vector under each pool source's model."""
    corpus = Dataset(spark, data_dir, fields=[TEXT]).corpus
    return corpus.model.transform(replicate_anchors_per_source(corpus.anchors))
