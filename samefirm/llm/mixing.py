"""Mixing sources to tempered weights under a token budget, with DataFrame functions alone.

A source with the share p of all tokens gets a weight in proportion to p ** exponent: 1 leaves the
mix as it is and 0 makes all sources equal. A source's documents are dealt into blocks, and every
epoch reads the blocks in a new order until the source's quota of the budget is used up.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from samefirm.llm.documents import explode_copies, text_or_empty, with_prefix_sum
from samefirm.operators.skew import BROADCAST_ROWS, join_many_to_one
from samefirm.workspace import materialize

# One job evaluates every midpoint that the next five halvings of the exponent's interval can need.
_BISECTION_STEPS_PER_JOB = 5
_BISECTION_JOBS = 4


def word_count() -> Column:
    """The runs of anything but ASCII white space in the column ``text``."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))


@dataclass(frozen=True)
class TemperatureSampler:
    """Draws ``budget_share`` times the tokens of a corpus, with its sources evened out.

    The exponent is the highest at which the entropy of the weights reaches ``target_entropy``, as
    a share of that of equal weights. If a source would then be read more than ``max_epochs``
    times, it is the lowest that keeps to this limit.
    """

    budget_share: float = 0.8
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    block_tokens: int = 50_000
    seed: int = 0
    broadcast_sources: int = BROADCAST_ROWS

    def __post_init__(self):
        if (
            not 0 < self.budget_share <= self.max_epochs
            or not 0 <= self.target_entropy <= 1
        ):
            raise ValueError(
                "budget_share must be in (0, max_epochs], target_entropy in [0, 1]"
            )

    def mix(self, documents: DataFrame, tokens: Column | None = None) -> DataFrame:
        """The drawn documents with all their columns, each as often as it is drawn."""
        return self.schedule(documents, tokens).select("document.*")

    def schedule(
        self,
        documents: DataFrame,
        tokens: Column | None = None,
        columns: Sequence[str] = ("*",),
    ) -> DataFrame:
        """A row for each draw: the ``columns`` of its ``document``, ``n_tokens``, ``epoch``, its
        ``start`` among the tokens drawn from its source, ``progress``, ``weight`` and ``exponent``.

        Sorting by ``progress``, from 0 to 1, interleaves the sources at their weights. A document
        is drawn if its middle lies within the quota, so each quota is met to half a document.
        ``tokens`` counts a document's tokens, by default its words. A document without any is
        never drawn, and one of any length is drawn whole or not at all. A null ``source`` is one
        more source, and repeated rows are separate documents.
        """
        rows = documents.select(
            xxhash64("source").alias("source_key"),
            (word_count() if tokens is None else tokens).cast("long").alias("n_tokens"),
            xxhash64(lit(self.seed), "doc_id", "text").alias("draw"),
            struct(*columns).alias("document"),
        )
        rows, sizes = self._with_copies_apart(rows)
        sizes = sizes.where("n_tokens > 0")
        sources = self._plan_sources(sizes)
        in_blocks = self._with_blocks(rows, sources).select(*rows.columns, "block")
        drawn = in_blocks.join(
            self._plan_blocks(sizes, sources), ["source_key", "block"]
        )

        in_block = (
            Window.partitionBy("source_key", "block", "epoch")
            .orderBy(xxhash64("draw", "epoch"), "n_tokens")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        size = greatest("n_tokens", lit(0))
        start = col("block_start") + F.sum(size).over(in_block) - size
        progress = when(size > 0, (col("start") + size / 2) / col("quota"))
        return (
            drawn.withColumn("start", start)
            .withColumn("progress", progress)
            .where("progress <= 1")
            .select(
                "document",
                "n_tokens",
                "epoch",
                "start",
                "progress",
                "weight",
                "exponent",
            )
        )

    def _with_copies_apart(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows, and a stored table of all but their ``document``.

        Rows that are equal in id and text have one ``draw`` and would all share a block. So they
        are counted and made anew, each with a draw of its own.
        """
        sizes = materialize(rows.drop("document"), "document-sizes")
        shared = materialize(
            sizes.groupBy("draw").count().where("count > 1"), "repeated-rows"
        )
        n_copies = shared.agg(F.sum("count")).first()[0]
        if not n_copies:
            return rows, sizes

        repeated, others = (
            join_many_to_one(rows, shared.select("draw"), ["draw"], how, count_on=sizes)
            for how in ("left_semi", "left_anti")
        )
        counted = repeated.groupBy(*rows.columns).agg(count("*").alias("copies"))
        counted = counted.withColumn(
            "draw", xxhash64("draw", col("document").cast("string"))
        )
        remade = explode_copies(counted, "draw", n_copies)
        remade = remade.withColumn("draw", xxhash64("draw", "copy")).drop("copy")
        rows = others.unionByName(remade)
        return rows, materialize(rows.drop("document"), "document-sizes")

    def _plan_sources(self, sizes: DataFrame) -> DataFrame:
        """The ``weight``, the ``quota`` of tokens and the number of blocks of each source."""
        totals = sizes.groupBy("source_key").agg(
            F.sum("n_tokens").alias("tokens"), count("*").alias("n_documents")
        )
        totals = materialize(totals, "source-totals")
        sums = totals.agg(F.sum("tokens"), F.sum("n_documents"), count("*")).first()
        all_tokens, all_documents, n_sources = (value or 1 for value in sums)
        shares = totals.withColumn("share", col("tokens") / all_tokens)

        exponent = self._bisect(shares, n_sources) if n_sources > 1 else 1.0
        tempered = F.pow("share", exponent)
        weight = tempered / (shares.agg(F.sum(tempered)).first()[0] or 1.0)
        planned = shares.select(
            "source_key",
            "tokens",
            lit(exponent).alias("exponent"),
            weight.alias("weight"),
            F.round(weight * (self.budget_share * all_tokens))
            .cast("long")
            .alias("quota"),
            ceil(col("tokens") / self.block_tokens).alias("n_blocks"),
            (col("n_documents") >= all_documents / self.broadcast_sources).alias(
                "is_large"
            ),
        )
        return materialize(planned, "source-plan")

    def _bisect(self, shares: DataFrame, n_sources: int) -> float:
        """The exponent. Entropy and repetition both fall as it rises, so there is one boundary."""
        wanted_entropy = self.target_entropy * math.log(n_sources) - 1e-12
        low, high, n_steps = 0.0, 1.0, 2**_BISECTION_STEPS_PER_JOB
        for _ in range(_BISECTION_JOBS):
            exponents = [
                low + (high - low) * step / n_steps for step in range(n_steps + 1)
            ]
            trials = _evaluate_exponents(shares, exponents).select(
                "exponent",
                col("entropy") >= wanted_entropy,
                col("boost") * self.budget_share > self.max_epochs + 1e-12,
            )
            even_enough, too_repetitive = {}, {}
            for exponent, is_even, is_repetitive in trials.collect():
                even_enough[exponent], too_repetitive[exponent] = is_even, is_repetitive
            if even_enough[high]:
                return high
            for _ in range(_BISECTION_STEPS_PER_JOB):
                middle = (low + high) / 2
                may_rise = even_enough[middle] or too_repetitive[middle]
                low, high = (middle, high) if may_rise else (low, middle)
        return high if too_repetitive[low] else low

    def _with_blocks(self, rows: DataFrame, sources: DataFrame) -> DataFrame:
        """Add the plan of each row's source, and its ``block``.

        If the sources are too many to broadcast, only the large ones are, which cannot be too
        many. The rest, none of them hot, go through a shuffle.
        """
        if sources.count() <= self.broadcast_sources:
            planned = rows.join(broadcast(sources), "source_key")
        else:
            large = broadcast(sources.where("is_large"))
            others = rows.join(large, "source_key", "left_anti").join(
                sources, "source_key"
            )
            planned = rows.join(large, "source_key").union(others)
        return planned.withColumn("block", pmod("draw", "n_blocks"))

    def _plan_blocks(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Each reading of a block that begins within its source's quota, and where it begins."""
        readings = (
            self._with_blocks(sizes, sources)
            .groupBy("source_key", "block", "tokens", "quota", "weight", "exponent")
            .agg(F.sum("n_tokens").alias("block_size"))
            .withColumn(
                "epoch", explode(expr("sequence(0, int((quota - 1) DIV tokens))"))
            )
            .withColumn(
                "turn", xxhash64(lit(self.seed), "source_key", "epoch", "block")
            )
            .where("quota > 0")
        )
        placed = with_prefix_sum(
            readings, "block_size", "turn", 50, ["source_key", "epoch"]
        )
        within_quota = (
            placed.withColumn("block_start", expr("epoch * tokens + before"))
            .where("block_start < quota")
            .drop("tokens", "block_size", "turn", "before")
        )
        return materialize(within_quota, "block-plan")


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> DataFrame:
    """For each exponent, the ``entropy`` of the weights and the greatest weight over its share."""
    tempered = F.pow("share", "exponent")
    total = F.sum(tempered)
    return (
        shares.withColumn("exponent", explode(lit(exponents)))
        .groupBy("exponent")
        .agg(
            (log(total) - F.sum(tempered * log(tempered)) / total).alias("entropy"),
            (F.max(tempered / col("share")) / total).alias("boost"),
        )
    )
