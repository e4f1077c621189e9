"""Job that validates blocking recall on holdout anchors."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, least, lit

from samefirm.columns import ANCHOR, ID, PAIR
from samefirm.filesystem import next_version, version_folder
from samefirm.functions.phonetics import PhoneticEncoder, metaphone
from samefirm.functions.scores import round_score
from samefirm.operators.blocking import BLOCKING_FIELDS
from samefirm.operators.labels import parse_truth
from samefirm.operators.neighbours import TOP_K
from samefirm.operators.recall import found_and_missed, missed_examples, recall_summary
from samefirm.operators.resolver import Resolver
from samefirm.operators.splits import (
    HOLDOUT_FRACTION,
    SEED,
    take_development_sample,
    holdout_split,
)
from samefirm.operators.word_search import WordSearch
from samefirm.sources.inputs import Input, Sources, load_truth
from samefirm.sources.tsv import write_tsv
from samefirm.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

RECALL_TARGET = 0.95


@dataclass(frozen=True)
class BlockingReport:
    """The evaluated anchors, their candidates, and the true matches that were found or missed."""

    anchors: DataFrame
    candidates: DataFrame
    entities: DataFrame
    path: str

    def summary(self, target: float = RECALL_TARGET) -> DataFrame:
        """Return one row: anchor count, macro and micro recall, and whether both meet ``target``."""
        min_recall = round_score(least("macro_recall", "micro_recall"))
        return recall_summary(self.entities).select(
            lit(self.anchors.count()).cast("bigint").alias("n_holdout"),
            "*",
            coalesce(min_recall >= target, lit(False)).alias("meets_target"),
        )

    def per_anchor(self) -> DataFrame:
        """Return one row per anchor, labelled or not, with its counts and missed ids."""
        recall_stats = self.entities.select(
            ANCHOR, "n_true", "n_found", "missed_entity_ids"
        )
        candidate_counts = self.candidates.groupBy(ANCHOR).agg(
            count("*").alias("n_candidates")
        )
        joined = self.anchors.join(candidate_counts, ANCHOR, "left").join(
            recall_stats, ANCHOR, "left"
        )
        return joined.fillna(0).fillna("")


def validate_blocking(
    spark: SparkSession,
    sources: Sources,
    label_file: Input,
    output_dir: str,
    *,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    top_k: int = TOP_K,
    sample_size: int | None = None,
    approximate: WordSearch | bool = False,
    sounds: PhoneticEncoder = metaphone,
) -> BlockingReport:
    """Block holdout anchors against the full pool and measure recall.

    Writes the summary and the first anchors with missed matches to a new directory in ``output_dir``.

    The pool is never split, so an anchor gets the same candidates as in a full run. For a quick
    check, set ``sample_size`` to limit the number of holdout anchors evaluated.
    """
    resolver = Resolver(top_k, approximate=approximate, sounds=sounds)
    sources = sources.load(spark)
    truth = parse_truth(load_truth(spark, label_file))

    holdout = holdout_split(sources.source1, holdout_share, seed).where("is_holdout")
    if sample_size is not None:
        holdout = take_development_sample(holdout, sample_size)
    sources = sources._replace(source1=materialize(holdout, "held-out"))
    corpus = resolver.prepare(sources, BLOCKING_FIELDS)
    anchors = corpus.anchors.selectExpr(f"{ID} AS {ANCHOR}")
    candidates = resolver.block(corpus).select(*PAIR)
    entities = checkpoint(
        found_and_missed(candidates, truth.join(anchors, ANCHOR, "left_semi"))
    )

    report_dir = version_folder(
        output_dir, next_version(spark, output_dir), "validation"
    )
    report = BlockingReport(anchors, candidates, entities, report_dir)
    write_tsv(report.summary(), report_dir, "summary")
    write_tsv(missed_examples(entities), report_dir, "missed_examples")
    log.info(
        "wrote the recall figures and examples of missed matches to %s", report_dir
    )
    return report
