"""Matching for orphan records, which blocking by country leaves without any candidates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, substring_index, when

from samefirm.columns import (
    ANCHOR,
    CANDIDATE,
    COUNTRY,
    ID,
    PAIR,
    SCORE,
    SOURCE,
    UNKNOWN_COUNTRY,
)
from samefirm.functions import places
from samefirm.operators.blocking import NAME_KEYS, key_pairs
from samefirm.operators.corpus import Corpus
from samefirm.operators.pairs import attach_records
from samefirm.operators.resolver import Resolver
from samefirm.operators.skew import join_many_to_one
from samefirm.workspace import checkpoint, materialize


def match_orphan_records(
    corpus: Corpus, raw_records: DataFrame, resolver: Resolver = Resolver()
) -> DataFrame:
    """Return the matching pairs that share a name key and contain exactly one orphan record.

    A record is an orphan if its country is unknown, or has only anchors or only pool records. It
    is scored using the other record's country, the ``assumed_country``, and so may match in
    several countries. ``raw_records`` supplies the corpus's original, unnormalized addresses.
    """
    pairs = _find_orphan_pairs(corpus)
    addresses = raw_records.select(ID, "business_address")

    def apply_assumed_countries(records: DataFrame, key: str) -> DataFrame:
        """Return one row per paired record and assumed country, with its address reparsed."""
        assumed_countries = pairs.select(col(key).alias(ID), COUNTRY).distinct()
        address = col("business_address")
        country = col(COUNTRY)
        overrides = {
            ID: concat_ws(",", ID, COUNTRY),
            "postal_code": places.postal_code(address, country),
            "state": places.state(address, country),
        }
        joined = assumed_countries.join(records.drop(COUNTRY), ID).join(addresses, ID)
        return materialize(
            joined.withColumns(overrides).drop("business_address"), "moved"
        )

    assumed_corpus = Corpus(
        apply_assumed_countries(corpus.anchors, ANCHOR),
        apply_assumed_countries(corpus.pool, CANDIDATE),
        corpus.model,
    )
    rekeyed_pairs = pairs.withColumns(
        {key: concat_ws(",", key, COUNTRY) for key in PAIR}
    )
    return resolver.resolve(assumed_corpus, rekeyed_pairs).matches.select(
        *(substring_index(key, ",", 1).alias(key) for key in PAIR),
        "stranded_side",
        col(COUNTRY).alias("assumed_country"),
        SCORE,
    )


def _find_orphan_pairs(corpus: Corpus) -> DataFrame:
    """Return candidate pairs with their ``stranded_side`` and the non-orphan record's country.

    Key blocking only pairs records within a country, so the country is replaced by a label for
    the orphan's side. Two records share that label only if exactly one of them is an orphan.
    """
    anchor_countries, pool_countries = (
        side.select(COUNTRY).distinct() for side in (corpus.anchors, corpus.pool)
    )
    shared_countries = anchor_countries.intersect(pool_countries).where(
        col(COUNTRY) != UNKNOWN_COUNTRY
    )
    shared_countries = materialize(
        shared_countries.withColumn("is_sound", lit(True)), "countries"
    )

    def label_orphan_side(
        records: DataFrame, own_side: str, other_side: str
    ) -> DataFrame:
        side = when(col("is_sound"), other_side).otherwise(own_side)
        flagged = join_many_to_one(records, shared_countries, [COUNTRY], "left")
        return materialize(
            flagged.select(ID, SOURCE, *NAME_KEYS.values(), side.alias(COUNTRY)), "keys"
        )

    anchors = label_orphan_side(corpus.anchors, "anchor", "pool")
    blocking_corpus = Corpus(anchors, label_orphan_side(corpus.pool, "pool", "anchor"))
    pairs = key_pairs(blocking_corpus).select(
        *PAIR, SOURCE, col(COUNTRY).alias("stranded_side")
    )
    country_sql = (
        f"if(stranded_side = 'anchor', cand_{COUNTRY}, s1_{COUNTRY}) AS {COUNTRY}"
    )
    with_countries = attach_records(checkpoint(pairs.distinct()), corpus, [COUNTRY])
    return checkpoint(with_countries.selectExpr(*pairs.columns, country_sql))
