"""Job that merges matched records from all sources into a master table of businesses."""

from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import ANCHOR_SOURCE, ID, MATCH_LIST, POOL_SOURCES
from samefirm.operators.clusters import cluster_entities
from samefirm.operators.corpus import Corpus
from samefirm.operators.pairs import extract_usable_pairs
from samefirm.operators.records import union_sources
from samefirm.operators.survivorship import VOTED_FIELDS, build_golden_records
from samefirm.sources.inputs import Input, Sources, load_truth
from samefirm.sources.keyed_table import KeyedTable


def master_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the master table, which has one golden record per business."""
    return KeyedTable(spark, f"{output_dir}/master", ["cluster_id"])


def crosswalk_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that maps each record to the ``cluster_id`` of its business."""
    return KeyedTable(spark, f"{output_dir}/crosswalk", [ID])


def build_master_table(
    spark: SparkSession, sources: Sources, match_file: Input, output_dir: str
) -> DataFrame:
    """Build and overwrite the master table and the crosswalk, and return the master table.

    ``match_file`` has the format of ``matching_results``, with lists or with one pair per row.
    Pairs with an unknown id or with records in different countries are dropped.
    """
    sources = sources.load(spark)
    matches = load_truth(spark, match_file)
    corpus = Corpus.prepare(*sources, VOTED_FIELDS)
    master = master_table(spark, output_dir)
    crosswalk = crosswalk_table(spark, output_dir)

    clusters = cluster_entities(
        extract_usable_pairs(matches, corpus, MATCH_LIST), corpus
    )
    crosswalk.replace(clusters.select(ID, "cluster_id"))
    raw_records = union_sources(dict(zip((ANCHOR_SOURCE, *POOL_SOURCES), sources)))
    records = corpus.anchors.unionByName(corpus.pool)
    master.replace(build_golden_records(crosswalk.read(), records, raw_records))
    return master.read()
