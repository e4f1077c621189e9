"""Blocking: generate candidate pool records for each anchor, always within the same country."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, create_map, explode, expr, lit

from samefirm.columns import ANCHOR, CANDIDATE, COUNTRY, ID, PAIR, SOURCE, TEXT
from samefirm.operators.corpus import Corpus
from samefirm.operators.neighbours import TOP_K, find_nearest_neighbours
from samefirm.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    join_many_to_many,
)
from samefirm.operators.word_search import WordSearch
from samefirm.workspace import checkpoint

# Maps each kind of name key to its column.
NAME_KEYS = {"phonetic": "phonetic_key", "sorted": "sorted_key"}
BLOCKING_FIELDS = [*NAME_KEYS.values(), TEXT]
# The key comes first because Spark sorts fastest on a high-cardinality leading column.
BLOCK_COLUMNS = ["block_key", COUNTRY, "key_kind"]

# Maps each kind of blocking key to its column name or expression.
BlockingKeys = Mapping[str, Column | str]


def _explode_block_keys(
    corpus: Corpus, keys: BlockingKeys
) -> tuple[DataFrame, DataFrame]:
    """Explode anchors and pool records to one row per non-empty blocking key."""
    key_map = create_map(
        *(arg for kind, key in keys.items() for arg in (lit(kind), key))
    )
    blocks = explode(key_map).alias("key_kind", "block_key")
    anchors = corpus.anchors.select(col(ID).alias(ANCHOR), COUNTRY, blocks)
    pool = corpus.pool.select(col(ID).alias(CANDIDATE), SOURCE, COUNTRY, blocks)
    return anchors.where("block_key != ''"), pool.where("block_key != ''")


def _blocking_key_flags() -> list[Column]:
    return [
        expr("any(key_kind <=> 'phonetic') AS by_phonetic"),
        expr("any(key_kind <=> 'sorted') AS by_sorted_token"),
    ]


def key_pairs(corpus: Corpus, keys: BlockingKeys = NAME_KEYS) -> DataFrame:
    """Return pairs that share a non-empty key, once per key kind. Blocks have no size limit."""
    return join_many_to_many(*_explode_block_keys(corpus, keys), BLOCK_COLUMNS)


def filter_anchors_by_shared_keys(anchors: DataFrame, records: DataFrame) -> DataFrame:
    """Return a superset of the anchors that share a name key with a small batch of pool records.

    Blocking the batch against the result costs one scan of all anchors instead of several shuffles.
    """
    if fits_broadcast(anchors):
        return anchors
    flagged = anchors
    for kind, key in NAME_KEYS.items():
        blocks = records.where(f"{key} != ''").selectExpr(
            key, COUNTRY, f"true AS in_{kind}"
        )
        flagged = flagged.join(
            broadcast_if_small(blocks.distinct()), [key, COUNTRY], "left"
        )
    in_any_block = " OR ".join(f"in_{kind}" for kind in NAME_KEYS)
    return checkpoint(flagged.where(in_any_block).select(*anchors.columns))


def block_on(corpus: Corpus, key_column: str) -> DataFrame:
    """Return pairs that match on one normalized column, along with the shared value."""
    return key_pairs(corpus, {key_column: key_column}).select(
        *PAIR, SOURCE, "block_key"
    )


def compute_block_sizes(corpus: Corpus) -> DataFrame:
    """Count the anchors, pool records and pairs in each name block without generating pairs."""
    anchors, pool = _explode_block_keys(corpus, NAME_KEYS)
    return (
        anchors.unionByName(pool, allowMissingColumns=True)
        .groupBy(*BLOCK_COLUMNS)
        .agg(count(ANCHOR).alias("n_anchors"), count(CANDIDATE).alias("n_pool"))
        .selectExpr(
            *reversed(BLOCK_COLUMNS),
            "n_anchors",
            "n_pool",
            "n_anchors * n_pool AS n_pairs",
        )
        .where("n_pairs > 0")
    )


def profile_block_sizes(corpus: Corpus) -> DataFrame:
    """Extend :func:`compute_block_sizes` with each block's share of the pairs for its key kind."""
    sizes = checkpoint(compute_block_sizes(corpus))
    totals_by_kind = sizes.groupBy("key_kind").agg(F.sum("n_pairs").alias("all_pairs"))
    return sizes.join(broadcast(totals_by_kind), "key_kind").selectExpr(
        *sizes.columns, "n_pairs / all_pairs AS pair_share"
    )


def block_with_size_limit(
    corpus: Corpus, max_pairs: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct pairs from name blocks of at most ``max_pairs`` pairs, and the skipped blocks.

    Oversized blocks are skipped entirely. This reduces volume at the cost of recall, so it is opt-in.
    """
    skipped = checkpoint(compute_block_sizes(corpus).where(col("n_pairs") > max_pairs))
    anchors, pool = _explode_block_keys(corpus, NAME_KEYS)
    pairs = join_many_to_many(
        anchors.join(skipped, BLOCK_COLUMNS, "left_anti"), pool, BLOCK_COLUMNS
    )
    return pairs.groupBy(*PAIR).agg(*_blocking_key_flags()), skipped


def resolve_word_search(approximate: WordSearch | bool) -> WordSearch | None:
    """Resolve the ``approximate`` setting to a ``WordSearch``, or ``None`` for exact search."""
    return WordSearch() if approximate is True else approximate or None


def find_neighbours(
    corpus: Corpus, top_k: int = TOP_K, approximate: WordSearch | bool = False
) -> DataFrame:
    """Find each anchor's nearest neighbours per source, using exact or approximate search."""
    search = resolve_word_search(approximate)
    return (
        search.neighbours(corpus, top_k)
        if search
        else find_nearest_neighbours(corpus, top_k)
    )


def find_candidates(
    corpus: Corpus, top_k: int = TOP_K, approximate: WordSearch | bool = False
) -> DataFrame:
    """Return the distinct pairs found by either name key or by the neighbour search."""
    return union_candidates(corpus, find_neighbours(corpus, top_k, approximate))


def union_candidates(corpus: Corpus, neighbours: DataFrame) -> DataFrame:
    """Union the pairs that share a name key with ``neighbours`` and deduplicate the result.

    Three flags indicate which blockers found each pair. ``neighbour_rank`` and ``tfidf_cosine``
    are set for pairs from ``neighbours`` and are null otherwise.
    """
    return (
        key_pairs(corpus)
        .unionByName(neighbours, allowMissingColumns=True)
        .groupBy(*PAIR, COUNTRY, SOURCE)
        .agg(
            *_blocking_key_flags(),
            expr("count(neighbour_rank) > 0 AS by_tfidf"),
            expr("min(neighbour_rank) AS neighbour_rank"),
            expr("min(cosine) AS tfidf_cosine"),
        )
    )
