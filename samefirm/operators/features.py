"""The nine similarity features used to score pairs and train matchers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, octet_length, when

from samefirm.columns import ANCHOR, CANDIDATE, COUNTRY, FEATURES, ID, PAIR, TEXT
from samefirm.functions.measures import Measure
from samefirm.functions.similarity import exact_match, jaro_winkler, token_jaccard
from samefirm.operators.corpus import Corpus
from samefirm.operators.pairs import attach_records
from samefirm.operators.shards import ShardPlan
from samefirm.operators.skew import find_hot_keys
from samefirm.workspace import materialize

COSINE = "tfidf_cosine"


class Comparison(NamedTuple):
    """A similarity measure and the record field it compares."""

    measure: Measure
    field: str


# All features except cosine similarity, which requires the TF-IDF model.
COMPARISONS = {
    "name_jw": Comparison(jaro_winkler, "name_core"),
    "name_token_jaccard": Comparison(token_jaccard, "name_core"),
    "addr_jw": Comparison(jaro_winkler, "addr_norm"),
    "addr_token_jaccard": Comparison(token_jaccard, "addr_norm"),
    "phonetic_match": Comparison(exact_match, "phonetic_key"),
    "sorted_key_match": Comparison(exact_match, "sorted_key"),
    "postal_match": Comparison(exact_match, "postal_code"),
    "state_match": Comparison(exact_match, "state"),
}
AGREEMENT_FEATURES = [
    name for name, (measure, _) in COMPARISONS.items() if measure is exact_match
]
JARO_WINKLER_FEATURES = [
    name for name, (measure, _) in COMPARISONS.items() if measure is jaro_winkler
]

# Per-field overhead in a shard, in addition to the field's text.
_BYTES_PER_FIELD = 8
# A record is long if its size exceeds this multiple of the mean.
_LONG_RECORD_FACTOR = 3
# Limits for colocating an anchor's pairs in one shard: pair count, and text bytes per pair.
_PAIRS_TOGETHER = 2_000
_MAX_COLOCATED_TEXT_BYTES = 600


def get_required_fields(features: Sequence[str]) -> list[str]:
    """Return the normalized fields needed to compute ``features``."""
    return sorted(
        {TEXT if name == COSINE else COMPARISONS[name].field for name in features}
    )


def compare_pairs(
    pairs: DataFrame,
    corpus: Corpus,
    features: Sequence[str] = FEATURES,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Add the requested features to ``pairs``, which must include the country and pool source.

    ``measures`` can override the measure of any feature except the cosine. Existing cosine values
    are preserved. ``pairs`` is read more than once and should be checkpointed.
    """
    passthrough = [column for column in pairs.columns if column not in features]
    return compare_pairs_with_fields(pairs, corpus, features, measures).select(
        *passthrough, *features
    )


def compare_pairs_with_fields(
    pairs: DataFrame,
    corpus: Corpus,
    features: Sequence[str],
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Like :func:`compare_pairs`, but keep the compared ``s1_<field>`` and ``cand_<field>`` columns."""
    attach = _attach_fields_and_cosine if COSINE in features else attach_records
    enriched = attach(pairs, corpus, get_required_fields(features))
    feature_columns = {
        name: (measures or {}).get(name, measure)(f"s1_{field}", f"cand_{field}")
        for name, (measure, field) in COMPARISONS.items()
        if name in features
    }
    return enriched.withColumns(feature_columns)


def plan_pair_shards(
    pairs: DataFrame, corpus: Corpus, fields: Sequence[str]
) -> ShardPlan:
    """Plan shards based on the estimated size of the pairs with ``fields`` attached.

    The estimate uses the actual size of long records and the mean size for all others, so that
    planning does not need to shuffle the pairs.
    """
    n_bytes = octet_length(
        concat_ws("", ID, COUNTRY, *fields)
    ) + _BYTES_PER_FIELD * len(fields)
    size_column = n_bytes.cast("long").alias("bytes")
    sides = [side.select(ID, size_column) for side in (corpus.anchors, corpus.pool)]
    size_stats = DataFrame.union(*sides).selectExpr(
        "ceil(avg(bytes)) AS mean", "max(bytes) AS most"
    )
    mean_bytes, max_bytes = size_stats.fillna(1).first()
    if max_bytes <= _LONG_RECORD_FACTOR * mean_bytes:
        return ShardPlan.even(pairs, f"{2 * mean_bytes}L")
    long_records = (
        materialize(
            side.where(f"bytes > {_LONG_RECORD_FACTOR * mean_bytes}"), "long-records"
        )
        for side in sides
    )
    sized = attach_records(pairs, Corpus(*long_records), ["bytes"], "left")
    return ShardPlan.even(
        sized, f"coalesce(s1_bytes, {mean_bytes}) + coalesce(cand_bytes, {mean_bytes})"
    )


def _attach_fields_and_cosine(
    pairs: DataFrame, corpus: Corpus, fields: Sequence[str]
) -> DataFrame:
    """Attach ``fields`` and fill in missing cosines. The sharding also balances later comparisons."""
    text_columns = (f"s1_{TEXT}", f"cand_{TEXT}")
    shard_key = PAIR
    if COSINE not in pairs.columns:
        pairs, shard_key = pairs.withColumn(
            COSINE, lit(None).cast("double")
        ), _shard_key(pairs, text_columns)
    plan = plan_pair_shards(pairs, corpus, fields)
    unscored_texts = {
        name: expr(f"if({COSINE} IS NULL, {name}, NULL)") for name in text_columns
    }
    sharded = plan.deal_out(
        attach_records(pairs, corpus, fields), shard_key
    ).withColumns(unscored_texts)
    return corpus.model.fill_cosines(sharded, plan, *text_columns, COSINE)


def _shard_key(pairs: DataFrame, text_columns: Sequence[str]) -> Sequence[Column | str]:
    """Return a key that colocates an anchor's pairs to reuse its vector, unless a shard could overflow."""
    if find_hot_keys(pairs, [ANCHOR], _PAIRS_TOGETHER) is not None:
        return PAIR
    return ANCHOR, when(
        octet_length(concat(*text_columns)) > _MAX_COLOCATED_TEXT_BYTES, col(CANDIDATE)
    )
