"""Survivorship rules: one golden record per business, with its most frequent name and address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from samefirm.columns import ANCHOR_SOURCE, COUNTRY, ID, SOURCE
from samefirm.workspace import materialize

# Normalized fields whose surviving value is chosen by frequency.
VOTED_FIELDS = ["name_canon", "addr_norm"]


def build_golden_records(
    crosswalk: DataFrame, records: DataFrame, raw_records: DataFrame
) -> DataFrame:
    """Build one row per ``cluster_id`` in ``crosswalk`` from its normalized and raw records.

    The most frequent name and address are chosen independently, ignoring empty values. Among the
    records with a most frequent value, the one with the smallest id supplies the raw spelling.
    Counts are partially aggregated before the shuffle, so no task collects a whole cluster.
    """
    fields = records.select(ID, SOURCE, COUNTRY, *VOTED_FIELDS)
    members = materialize(
        crosswalk.select(ID, "cluster_id").join(fields, ID), "members"
    )

    def select_most_frequent(
        field: str, raw_field: str, id_col: str, count_col: str
    ) -> DataFrame:
        by_value = members.where(col(field) != "").groupBy("cluster_id", field)
        return (
            by_value.agg(count("*").alias("n_votes"), F.min(ID).alias(ID))
            .groupBy("cluster_id")
            .agg(
                expr(f"min(struct(-n_votes, {ID})).{ID} AS {ID}"),
                count("*").alias(count_col),
            )
            .join(raw_records.select(ID, raw_field), ID)
            .withColumnRenamed(ID, id_col)
        )

    clusters = members.groupBy("cluster_id").agg(
        F.min(COUNTRY).alias(COUNTRY),
        count("*").alias("n_records"),
        count_if(col(SOURCE) == ANCHOR_SOURCE).alias("n_anchors"),
    )
    names = select_most_frequent(
        "name_canon", "business_name", "name_entity_id", "n_names"
    )
    addresses = select_most_frequent(
        "addr_norm", "business_address", "address_entity_id", "n_addresses"
    )
    return (
        clusters.join(names, "cluster_id", "left")
        .join(addresses, "cluster_id", "left")
        .fillna(0)
        .select(
            *("cluster_id", COUNTRY, "business_name", "business_address"),
            *("name_entity_id", "address_entity_id"),
            *("n_records", "n_anchors", "n_names", "n_addresses"),
        )
    )
