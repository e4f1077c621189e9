"""Top collocations per language, using best-first branch and bound over phrase prefixes.

If a phrase occurs ``a`` times and its first word occurs ``l`` times, then 2a / (l + a) is an upper
bound on the score of that phrase and of any phrase it is a prefix of. Expanding a phrase counts
its one-word extensions on both sides, which yields its children and determines whether a longer
phrase subsumes it.

A single word has an upper bound of 1, so all frequent words are expanded first. Each later scan
expands the frontier (unexpanded) phrases whose bound reaches a lookahead rank in the provisional
ranking. The lookahead doubles on every scan to keep the number of scans low. A language converges
once no frontier phrase can beat or tie its k-th ranked phrase, and later scans skip it.
"""

import logging
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from samefirm.llm.documents import staged, text_or_empty
from samefirm.llm.phrase_counts import (
    Sieve,
    count_extensions,
    count_bigrams,
    count_words,
)
from samefirm.operators.numbering import with_row_number
from samefirm.operators.skew import fits_broadcast, join_many_to_one

log = logging.getLogger(__name__)

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000

_KEY = ["phrase", "lang"]


@dataclass(frozen=True)
class CollocationMiner:
    """Ranks phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a language.

    Splitting a phrase with count ``a`` into two parts with counts ``l`` and ``r`` gives the Dice
    score 2a / (l + r), in integer millionths. The lowest-scoring split is used, with ties going to
    the earliest. A phrase is subsumed, and excluded, if a longer candidate that contains it
    accounts for at least ``swallow_percent`` percent of its occurrences.
    """

    top: int = 2_000
    min_count: int = 30
    max_words: int = 4
    swallow_percent: int = 80

    def __post_init__(self):
        if min(self.top, self.min_count) < 1 or self.max_words < 2:
            raise ValueError(
                "top and min_count must be positive, and max_words at least 2"
            )

    def mine(self, documents: DataFrame) -> DataFrame:
        """Return the ``top`` phrases for each language.

        The columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``,
        where ``n`` is the language's total word count. Score ties are broken by descending ``a``,
        then by the phrase's UTF-8 byte order. All occurrences are counted, including overlapping
        ones and those in duplicate rows, regardless of text length. A null ``lang`` is treated as
        ``und`` and a null text as empty. Languages with no frequent phrases produce no rows.
        """
        lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        texts = documents.select(lang.alias("lang"), text_or_empty().alias("text"))
        words = count_words(texts, self.min_count)
        bigrams = count_bigrams(texts, self.min_count)
        ranking = self._settled_ranking(texts, words.union(bigrams), Sieve.of(bigrams))
        totals = staged(
            words.where("phrase = ''").selectExpr("lang", "a AS n"), "word-totals"
        )
        ranked = join_many_to_one(ranking, totals, ["lang"])
        return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

    def _settled_ranking(
        self, texts: DataFrame, counts: DataFrame, bigrams: Sieve
    ) -> DataFrame:
        expanded = counts.select(*_KEY).limit(0)
        limits = (self.max_words, self.min_count)
        for scan in count(1):
            candidates = self._candidates(counts)
            lookahead = self.top << scan
            order = [desc("score"), desc("a"), "phrase"]
            eligible = candidates.where("NOT is_swallowed")
            ranking = with_row_number(eligible, ["lang"], order, "rank")
            ranking = staged(ranking.where(col("rank") <= lookahead), "ranking")

            frontier = candidates.where(_size() < self.max_words).join(
                expanded, _KEY, "left_anti"
            )
            best = self._within_reach(frontier, ranking, lookahead)
            active_langs = staged(
                best.where("is_decisive").select("lang").distinct(), "unsettled"
            )
            if active_langs.isEmpty():
                return ranking.where(col("rank") <= self.top)

            # Scoring an extension requires the counts of its suffixes, so expand suffixes too.
            suffixes = (
                join_many_to_one(best, active_langs, ["lang"], "left_semi")
                .withColumn("n_last", explode(sequence(lit(2), _size())))
                .selectExpr("substring_index(phrase, ' ', -n_last) AS phrase", "lang")
            )
            to_expand = staged(suffixes.subtract(expanded), "growing")
            log.info("scan %d grows %d phrases", scan, to_expand.count())
            if fits_broadcast(active_langs):
                texts = texts.join(broadcast(active_langs), "lang", "left_semi")
            extensions = count_extensions(texts, Sieve.of(to_expand), bigrams, *limits)
            counts = staged(counts.union(extensions).distinct(), "known")
            expanded = expanded.union(to_expand)

    def _candidates(self, counts: DataFrame) -> DataFrame:
        """Compute the lowest-scoring split and ``bound`` of phrases whose parts all have counts.

        ``is_swallowed`` is final once a phrase has been expanded: any phrase that subsumes it
        contains a one-word extension of it, which is at least as frequent and also subsumes it.
        """
        splits = (
            counts.where(_size() > 1)
            .withColumn("size", _size())
            .withColumn("k", explode(sequence(lit(1), col("size") - 1)))
            .withColumn("head", expr("substring_index(phrase, ' ', k)"))
            .withColumn("tail", expr("substring_index(phrase, ' ', k - size)"))
        )
        with_head = join_many_to_one(
            splits, counts.toDF("head", "lang", "l"), ["head", "lang"]
        )
        tails = counts.toDF("tail", "lang", "r")
        splits = staged(
            join_many_to_one(with_head, tails, ["tail", "lang"], count_on=splits),
            "cuts",
        )

        def when_subsumed(part_col: str, count_col: str) -> Column:
            return when(
                100 * _to_decimal("a") >= self.swallow_percent * _to_decimal(count_col),
                col(part_col),
            )

        parts = array_compact(
            array(when_subsumed("head", "l"), when_subsumed("tail", "r"))
        )
        subsumed = splits.select(explode(parts).alias("phrase"), "lang").distinct()
        min_split = F.min(
            struct(dice_score("a", "l", "r").alias("score"), "k", "l", "r")
        )
        scored = (
            splits.groupBy(*_KEY, "a")
            .agg(min_split, F.min(dice_score("a", "l", "a")), F.count("*"))
            .toDF(*_KEY, "a", "cut", "bound", "n_cuts")
            .where(col("n_cuts") == _size() - 1)
            .select(*_KEY, "a", "cut.l", "cut.r", "cut.score", "bound")
        )
        flagged = scored.join(
            subsumed.withColumn("is_swallowed", lit(True)), _KEY, "left"
        )
        return staged(flagged.fillna(False), "candidates")

    def _within_reach(
        self, frontier: DataFrame, ranking: DataFrame, lookahead: int
    ) -> DataFrame:
        """Return the frontier phrases whose upper bound reaches rank ``lookahead``.

        ``is_decisive`` flags those that also reach rank ``top``. An extension is never more
        frequent than its prefix, which resolves most score ties.
        """

        def cutoff_at(rank: int) -> Column:
            return F.max(when(col("rank") == rank, array("score", "a")))

        def meets_cutoff(cutoff_col: str) -> Column:
            return col(cutoff_col).isNull() | (array("bound", "a") >= col(cutoff_col))

        cutoffs = ranking.groupBy("lang").agg(cutoff_at(self.top), cutoff_at(lookahead))
        cutoffs = staged(cutoffs.toDF("lang", "last_wanted", "last_in_reach"), "bars")
        best = join_many_to_one(frontier, cutoffs, ["lang"], "left").where(
            meets_cutoff("last_in_reach")
        )
        return staged(
            best.select(*_KEY, meets_cutoff("last_wanted").alias("is_decisive")),
            "frontier",
        )


def dice_score(joint_col: str, left_col: str, right_col: str) -> Column:
    """Compute the Dice score 2 * joint / (left + right) in millionths, rounded down."""
    return call_function(
        "div",
        2 * MAX_SCORE * _to_decimal(joint_col),
        _to_decimal(left_col) + _to_decimal(right_col),
    )


def _to_decimal(name: str) -> Column:
    """Cast a count column to decimal so that products stay exact beyond 64 bits."""
    return col(name).cast("decimal(19, 0)")


def _size() -> Column:
    return size(split("phrase", " "))
