"""Learn exact-match blocking keys from labels, using a greedy set cover of the true pairs.

A *part* is a short value derived from a normalized record, and a *key* consists of one or two
parts. Keys are evaluated without generating candidate pairs: cost comes from block sizes, and gain
from a single count of the true pairs by agreement pattern (the set of parts on which they match).
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    concat_ws,
    expr,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from samefirm.columns import ANCHOR, COUNTRY, ID, PAIR, SOURCE
from samefirm.functions.text import null_if_empty, empty_if_null, tokens
from samefirm.operators.blocking import key_pairs
from samefirm.operators.corpus import Corpus
from samefirm.operators.labels import true_pairs
from samefirm.operators.pairs import attach_records
from samefirm.operators.skew import find_hot_keys
from samefirm.workspace import checkpoint, materialize

PART_FIELDS = [
    "name_core",
    "addr_norm",
    "sorted_key",
    "phonetic_key",
    "postal_code",
    "state",
]
KEY_PARTS = [
    *("addr_norm", "addr_number", "addr_start", "addr_word", "name_start", "name_word"),
    *("phonetic_key", "postal_code", "sorted_key", "state"),
]
# A key's name lists its parts in alphabetical order.
CANDIDATE_KEYS = [
    "+".join(parts) for size in (1, 2) for parts in combinations(KEY_PARTS, size)
]

# Maximum average number of pairs that a key may generate per training anchor.
PAIR_BUDGET = 20

# A key's leading part is the one listed first. Long, high-cardinality parts go first to be shuffled least.
_LEADING_PARTS = [
    *(
        "addr_norm",
        "sorted_key",
        "phonetic_key",
        "addr_start",
        "name_word",
        "addr_word",
    ),
    *("postal_code", "addr_number", "name_start", "state"),
]
_LEAD_COLUMNS = ["lead", "lead_no", COUNTRY]
_LEADS_PER_TASK = 100_000


class KeySelectionStep(NamedTuple):
    """A selected key: its training pair count and gain, and cumulative train and holdout recall."""

    key_name: str
    n_pairs: int
    n_gained: int
    train_recall: float
    holdout_recall: float | None


def with_key_parts(corpus: Corpus) -> Corpus:
    """Materialize the corpus with all ``KEY_PARTS`` in place of its fields. Empty parts are null.

    Five parts are unmodified fields. A ``word`` is the longest token, with ties going to the
    lexicographically smallest. A ``start`` is the first three code points of a name or the first
    two tokens of an address. The address ``number`` is its first token of only ASCII digits.
    """

    def longest_token(field: str) -> Column:
        ranked = transform(
            tokens(field), lambda token: struct(-length(token), token.alias("word"))
        )
        return array_min(ranked)["word"]

    derived = {
        "name_start": substring("name_core", 1, 3),
        "name_word": longest_token("name_core"),
        "addr_start": substring_index("addr_norm", " ", 2),
        "addr_word": longest_token("addr_norm"),
        "addr_number": regexp_extract("addr_norm", "(?<![^ ])[0-9]+(?![^ ])", 0),
    }
    parts = [null_if_empty(derived.get(name, name)).alias(name) for name in KEY_PARTS]
    sides = (
        side.select(ID, SOURCE, COUNTRY, *parts)
        for side in (corpus.anchors, corpus.pool)
    )
    return Corpus(*(materialize(side, "key-parts") for side in sides))


def learn_keys(
    keyed_corpus: Corpus,
    truth: DataFrame,
    target_recall: float,
    pair_budget: float = PAIR_BUDGET,
) -> list[KeySelectionStep]:
    """Select keys until micro recall on the non-holdout anchors reaches ``target_recall``.

    Each step selects the key within budget that covers the most uncovered training true pairs. Ties
    are broken by fewest pairs, then by key name. Selection stops early if no key adds coverage.
    """
    training = Corpus(keyed_corpus.anchors.where("NOT is_holdout"), keyed_corpus.pool)
    max_pairs = pair_budget * training.anchors.count()
    eligible_costs = {
        key: n_pairs
        for key, n_pairs in compute_key_costs(training)
        if n_pairs <= max_pairs
    }
    return list(
        _greedy_set_cover(
            eligible_costs,
            *_count_agreement_patterns(keyed_corpus, truth),
            Fraction(str(target_recall)),
        )
    )


def compute_key_costs(
    keyed_corpus: Corpus, rows_per_task: int = _LEADS_PER_TASK
) -> list[tuple[str, int]]:
    """Count the pairs each of ``CANDIDATE_KEYS`` would generate. Keys with none may be omitted.

    Each record is shuffled once per part rather than once per key: rows are partitioned by leading
    part, so all blocks that share its value are counted in the same task. Only hot values, which
    are too frequent for one task, are shuffled once per key.
    """
    anchors, pool = (
        side.select(*KEY_PARTS, COUNTRY, lit(is_anchor).alias("is_anchor"))
        for side, is_anchor in (
            (keyed_corpus.anchors, True),
            (keyed_corpus.pool, False),
        )
    )
    records = anchors.union(pool)
    cores = records.sparkSession.sparkContext.defaultParallelism
    n_tasks = cores * (1 + len(KEY_PARTS) * records.count() // (cores * rows_per_task))
    leading_parts = inline(
        array(*map(_lead_and_trailing_parts, range(len(_LEADING_PARTS))))
    )
    exploded = records.select(leading_parts, COUNTRY, "is_anchor").where(
        "lead IS NOT NULL"
    )

    hot_keys = find_hot_keys(exploded, _LEAD_COLUMNS, rows_per_task)
    unskewed = (
        exploded
        if hot_keys is None
        else exploded.join(hot_keys, _LEAD_COLUMNS, "left_anti")
    )
    blocks = _count_block_pairs(unskewed.repartition(n_tasks, *_LEAD_COLUMNS))
    if hot_keys is not None:
        blocks = blocks.union(
            _count_block_pairs(exploded.join(hot_keys, _LEAD_COLUMNS, "left_semi"))
        )
    costs = blocks.groupBy("lead_no", "distance").agg(F.sum("n_pairs")).collect()
    return [
        ("+".join(sorted({_LEADING_PARTS[i], _LEADING_PARTS[i + offset]})), n_pairs)
        for i, offset, n_pairs in costs
    ]


def _lead_and_trailing_parts(lead_no: int) -> Column:
    """Pack a leading part with its tab-separated trailing parts. The initial "+" marks the one-part key."""
    trailing = concat_ws(
        "\t", lit("+"), *map(empty_if_null, _LEADING_PARTS[lead_no + 1 :])
    )
    leading = col(_LEADING_PARTS[lead_no]).alias("lead")
    return struct(leading, lit(lead_no).alias("lead_no"), trailing.alias("partners"))


def _count_block_pairs(exploded: DataFrame) -> DataFrame:
    """Count pairs per block, keyed by a leading part and the part ``distance`` positions after it."""
    trailing_part = posexplode(split("partners", "\t")).alias("distance", "partner")
    return (
        exploded.select(*_LEAD_COLUMNS, "is_anchor", trailing_part)
        .where("partner != ''")
        .groupBy(*_LEAD_COLUMNS, "distance", "partner")
        .agg(expr("count_if(is_anchor) * count_if(NOT is_anchor) AS n_pairs"))
    )


def block_on_keys(keyed_corpus: Corpus, keys: Sequence[str]) -> DataFrame:
    """Return distinct pairs sharing any of ``keys``; ``step`` is the first shared key's 1-based index."""
    unknown = sorted(set(keys) - set(CANDIDATE_KEYS))
    if unknown:
        raise ValueError(
            f"unknown keys {unknown}; a key is one or two of {KEY_PARTS}, in that order"
        )
    keys_by_step = {str(step): _key_value(key) for step, key in enumerate(keys, 1)}
    pairs = key_pairs(keyed_corpus, keys_by_step or {"0": lit("")})
    return pairs.groupBy(*PAIR, COUNTRY, SOURCE).agg(expr("min(int(key_kind)) AS step"))


def _key_value(key: str) -> Column:
    """Join the key's parts with a tab, which normalized text never contains. Null if any part is."""
    return expr(" || '\\t' || ".join(key.split("+")))


def _count_agreement_patterns(
    keyed_corpus: Corpus, truth: DataFrame
) -> tuple[Counter, Counter]:
    """Count true pairs by their set of matching parts, separately for training and holdout anchors.

    The set is empty if the pool record is unknown or belongs to another country.
    """
    anchor_splits = keyed_corpus.anchors.select(col(ID).alias(ANCHOR), "is_holdout")
    pairs = checkpoint(true_pairs(truth).join(anchor_splits, ANCHOR))
    same_country = f"s1_{COUNTRY} = cand_{COUNTRY}"
    matching_parts = (
        when(expr(f"{same_country} AND s1_{name} = cand_{name}"), name)
        for name in KEY_PARTS
    )
    pattern_counts = (
        attach_records(pairs, keyed_corpus, [COUNTRY, *KEY_PARTS], "left")
        .groupBy("is_holdout", array_compact(array(*matching_parts)))
        .count()
    )
    counts_by_split = Counter(), Counter()
    for is_holdout, parts, count in pattern_counts.collect():
        counts_by_split[is_holdout][frozenset(parts)] = count
    return counts_by_split


def _greedy_set_cover(
    costs: Mapping[str, int],
    training: Counter,
    holdout: Counter,
    target_recall: Fraction,
) -> Iterator[KeySelectionStep]:
    def drop_covered(key: str, counts: Counter) -> Counter:
        parts = set(key.split("+"))
        return Counter(
            {
                pattern: count
                for pattern, count in counts.items()
                if not parts <= pattern
            }
        )

    def recall(uncovered: Counter, all_counts: Counter) -> float | None:
        n_true = all_counts.total()
        return (n_true - uncovered.total()) / n_true if n_true else None

    uncovered, uncovered_holdout = training, holdout
    while costs and uncovered.total() > (1 - target_recall) * training.total():
        candidates = (
            (drop_covered(key, uncovered).total(), costs[key], key) for key in costs
        )
        n_uncovered, n_pairs, key = min(candidates)
        if not (n_gained := uncovered.total() - n_uncovered):
            return
        uncovered, uncovered_holdout = drop_covered(key, uncovered), drop_covered(
            key, uncovered_holdout
        )
        recalls = recall(uncovered, training), recall(uncovered_holdout, holdout)
        yield KeySelectionStep(key, n_pairs, n_gained, *recalls)
