"""Combine raw source tables into one table of normalized records."""

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit, trim

from samefirm.columns import COUNTRY, ID, NORMALIZED_FIELDS, RAW_FIELDS, SOURCE
from samefirm.functions import names, places
from samefirm.functions.phonetics import PhoneticEncoder, metaphone
from samefirm.functions.text import apply_rules, clean, collapse_separators
from samefirm.operators.skew import join_many_to_one, repartition_if_small
from samefirm.workspace import checkpoint

RULES_PER_PASS = 1_000


def union_all_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sources, tagging rows with their source and replacing null fields with ``''``."""
    record_id = col(ID).cast("string")
    fields = [expr(f"coalesce(string({field}), '') AS {field}") for field in RAW_FIELDS]
    tagged_dfs = [
        df.select(record_id, lit(name).alias(SOURCE), *fields)
        for name, df in sources.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Combine the sources with :func:`union_all_sources` and drop duplicate rows."""
    return repartition_if_small(union_all_sources(sources), ID).distinct()


def with_country(records: DataFrame) -> DataFrame:
    """Add the normalized country to raw records without normalizing other fields."""
    return records.withColumn(COUNTRY, places.normalize_country(clean(col("country"))))


def filter_by_countries(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Keep the raw records whose normalized country is in ``countries``."""
    keyed_records = with_country(records)
    return join_many_to_one(
        keyed_records, countries.select(COUNTRY), [COUNTRY], "left_semi"
    ).drop(COUNTRY)


def normalize_records(
    records: DataFrame,
    name_col: str = "business_name",
    address_col: str = "business_address",
    country_col: str = "country",
    sounds: PhoneticEncoder = metaphone,
) -> DataFrame:
    """Replace the three raw fields with cleaned fields and blocking keys; keep other columns.

    Each row is transformed independently, so this needs no shuffle and works on streams. Only
    ``postal_code`` and ``state`` are nullable. ``sounds`` encodes the tokens of the phonetic key.
    """
    raw_cols = {name_col, address_col, country_col}
    passthrough_cols = [column for column in records.columns if column not in raw_cols]
    name = col("name_clean")
    address = col(address_col)
    country = places.normalize_country(clean(col(country_col)))
    # Keep all Unicode normalization in this projection. Spark would collapse it with any later
    # projection that also normalizes Unicode, and then recompute each field on every use.
    cleaned_fields = {
        "name_clean": clean(col(name_col)),
        "addr_norm": places.normalize_address(clean(address)),
        COUNTRY: country,
        "postal_code": places.postal_code(address, country),
        "state": places.state(address, country),
    }
    name_variants = {
        "name_core": names.core_name(name),
        "name_canon": names.canonical_name(name),
    }
    blocking_keys = {
        "sorted_key": names.sorted_token_key("name_core"),
        "phonetic_key": names.phonetic_key("name_core", sounds=sounds),
        "match_text": trim(concat_ws(" ", "name_canon", "addr_norm")),
    }
    normalized = (
        records.withColumns(cleaned_fields)
        .withColumns(name_variants)
        .withColumns(blocking_keys)
    )
    return normalized.select(*passthrough_cols, *NORMALIZED_FIELDS)


def rewrite_terms(
    df: DataFrame, text_col: str, rules: DataFrame, rules_per_pass: int = RULES_PER_PASS
) -> DataFrame:
    """Apply a table of ``rule_no, term, replacement`` rules to a text column in ``rule_no`` order.

    Whitespace is collapsed only after the last rule. Rules are embedded in the query plan in
    bounded batches, so a long rule list takes several passes over the data.
    """
    ordered_rules = (
        rules.orderBy("rule_no").select("term", "replacement").toLocalIterator()
    )
    for batch_index, batch in enumerate(batched(ordered_rules, rules_per_pass)):
        df = checkpoint(df) if batch_index else df
        df = df.withColumn(text_col, apply_rules(col(text_col), batch))
    return df.withColumn(text_col, collapse_separators(col(text_col)))
