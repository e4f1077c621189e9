"""Profile normalized records to evaluate blocking keys and estimate costs before a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from samefirm.columns import ANCHOR_SOURCE, COUNTRY, POOL_SOURCES, SOURCE
from samefirm.functions.names import significant_tokens
from samefirm.functions.phonetics import metaphone
from samefirm.functions.text import null_if_empty
from samefirm.operators.skew import join_many_to_one
from samefirm.operators.totals import ALL_COUNTRIES
from samefirm.workspace import checkpoint

KEY_FIELDS = ("name_core", "sorted_key", "phonetic_key", "addr_norm", "postal_code")
MIN_TOKEN_FREQUENCY = 0.01

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_country_partitions(records: DataFrame) -> DataFrame:
    """Count records per source and comparisons without blocking for each country with anchors."""
    source_counts = [
        count_if(col(SOURCE) == source).alias(f"n_{source.lower()}")
        for source in (ANCHOR_SOURCE, *POOL_SOURCES)
    ]
    return (
        records.groupBy(COUNTRY)
        .agg(*source_counts)
        .where("n_s1 > 0")
        .withColumn("n_comparisons", expr("n_s1 * (n_s2 + n_s3)"))
    )


def profile_field_coverage(records: DataFrame, copies: str) -> DataFrame:
    """Report the completeness of the linkage fields per source and country.

    ``copies`` names the column holding the number of raw rows each record represents.
    """
    return records.groupBy(SOURCE, COUNTRY).agg(
        F.sum(copies).alias("n_rows"),
        expr("count(*) AS n_records"),
        expr("count_if(name_core = '') AS n_no_name"),
        expr("count_if(addr_norm = '') AS n_no_address"),
        expr("count_if(sorted_key = '' AND phonetic_key = '') AS n_no_key"),
        expr("count(postal_code) AS n_postal"),
        expr("count(state) AS n_state"),
    )


def profile_key_selectivity(
    records: DataFrame, fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Return the non-empty count and approximate distinct count of each field.

    Each field has one row per country, plus an overall row that merges the per-country sketches.
    """
    value = null_if_empty("value")
    sketch = hll_sketch_agg(value, _SKETCH_BITS)
    return (
        records.unpivot(COUNTRY, list(fields), "field", "value")
        .groupBy("field", COUNTRY)
        .agg(count(value).alias("n_filled"), sketch.alias("sketch"))
        .withColumn(COUNTRY, explode(array(COUNTRY, lit(ALL_COUNTRIES))))
        .groupBy("field", COUNTRY)
        .agg(
            F.sum("n_filled").alias("n_filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def _distinct_tokens() -> Column:
    return array_distinct(significant_tokens("name_core"))


def profile_phonetic_codes(records: DataFrame) -> DataFrame:
    """Return each significant name token with its Metaphone code and record count."""
    token = explode(_distinct_tokens()).alias("token")
    token_counts = (
        records.select(token).groupBy("token").agg(count("*").alias("n_records"))
    )
    return token_counts.select("token", metaphone("token").alias("code"), "n_records")


def find_frequent_name_tokens(
    records: DataFrame, min_frequency: float = MIN_TOKEN_FREQUENCY
) -> DataFrame:
    """Return significant name tokens found in at least ``min_frequency`` of a country's records.

    A null sentinel token is appended to every record, so its count gives the country's total.
    """
    tokens_with_sentinel = array_append(_distinct_tokens(), lit(None).cast("string"))
    token_counts = checkpoint(
        records.select(COUNTRY, explode(tokens_with_sentinel).alias("token"))
        .groupBy(COUNTRY, "token")
        .agg(count("*").alias("n_records"))
    )
    country_totals = token_counts.where("token IS NULL").selectExpr(
        COUNTRY, "n_records AS n_country"
    )
    tokens = join_many_to_one(
        token_counts.where("token IS NOT NULL"), country_totals, [COUNTRY]
    )
    return tokens.where(expr("n_records / n_country") >= min_frequency)
