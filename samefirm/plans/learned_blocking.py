"""Jobs that learn exact blocking keys from labels and apply them to other sources.

Blocking on exact keys is a plain equi-join, far cheaper than any nearest neighbour search.
"""

import json
import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from samefirm import filesystem
from samefirm.columns import CANDIDATE_LIST, RANK_DECIMALS
from samefirm.operators.corpus import Corpus
from samefirm.operators.key_learning import (
    PAIR_BUDGET,
    PART_FIELDS,
    KeySelectionStep,
    block_on_keys,
    learn_keys,
    with_key_parts,
)
from samefirm.operators.labels import parse_truth
from samefirm.operators.resolver import Resolver
from samefirm.operators.splits import HOLDOUT_FRACTION, SEED, holdout_split
from samefirm.plans.validation import RECALL_TARGET
from samefirm.sources.inputs import Input, Sources, load_truth
from samefirm.sources.outputs import CANDIDATES_NAME, check_replaceable, write_pairs
from samefirm.workspace import checkpoint

log = logging.getLogger(__name__)

KEYS_NAME = "blocking_keys"

_STEP_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "key_name": pa.string(),
        **dict.fromkeys(["n_pairs", "n_gained", "n_candidates"], pa.int64()),
        **dict.fromkeys(["train_recall", "holdout_recall"], pa.float64()),
    }
)


@dataclass(frozen=True)
class KeyReport:
    """The selected keys, the candidate pairs they generate for all anchors, and their saved path."""

    steps: list[KeySelectionStep]
    candidates: DataFrame
    meets_target: bool
    keys_path: str

    def table(self) -> DataFrame:
        """Return one row per step, with the cumulative count of distinct pairs over all anchors."""
        counts_by_step = dict(self.candidates.groupBy("step").count().collect())
        rows, n_candidates = [], 0
        for step_number, step in enumerate(self.steps, 1):
            n_candidates += counts_by_step[step_number]
            rows.append(
                {"step": step_number, "n_candidates": n_candidates, **step._asdict()}
            )
        spark = self.candidates.sparkSession
        return spark.createDataFrame(pa.Table.from_pylist(rows, _STEP_SCHEMA))


def learn_blocking_keys(
    spark: SparkSession,
    sources: Sources,
    label_file: Input,
    output_dir: str,
    *,
    recall_target: float = RECALL_TARGET,
    pair_budget: float = PAIR_BUDGET,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> KeyReport:
    """Learn keys, save them as ``blocking_keys`` and write ``candidate_pairs``, one row per pair.

    Holdout labels do not influence key selection. They are only used to check whether the keys
    reach ``recall_target`` on unseen anchors.
    """
    if not 0 <= recall_target <= 1 or pair_budget < 0:
        raise ValueError(
            "the recall target must be a share and the pair budget not negative"
        )
    check_replaceable(spark, output_dir, CANDIDATES_NAME)
    sources = sources.load(spark)
    truth = parse_truth(load_truth(spark, label_file))

    corpus = with_key_parts(Resolver().prepare(sources, PART_FIELDS))
    split_corpus = Corpus(
        holdout_split(corpus.anchors, holdout_share, seed), corpus.pool
    )
    steps = learn_keys(split_corpus, truth, recall_target, pair_budget)
    keys = [step.key_name for step in steps]
    keys_path = f"{output_dir}/{KEYS_NAME}"
    save_keys(spark, keys, keys_path)
    candidates = checkpoint(block_on_keys(corpus, keys))
    write_pairs(corpus.anchors, candidates, CANDIDATE_LIST, output_dir)

    recall = steps[-1].holdout_recall if steps else None
    meets_target = recall is not None and round(recall, RANK_DECIMALS) >= recall_target
    log.info(
        "the keys %s have a held-out recall of %s; target met: %s",
        keys,
        recall,
        meets_target,
    )
    return KeyReport(steps, candidates, meets_target, keys_path)


def block_with_saved_keys(
    spark: SparkSession, sources: Sources, keys_path: str, output_dir: str
) -> DataFrame:
    """Block on saved keys, write ``candidate_pairs`` with one row per pair and return those rows."""
    check_replaceable(spark, output_dir, CANDIDATES_NAME)
    sources = sources.load(spark)
    keys = load_keys(spark, keys_path)
    corpus = with_key_parts(Resolver().prepare(sources, PART_FIELDS))
    candidates = checkpoint(block_on_keys(corpus, keys))
    return write_pairs(corpus.anchors, candidates, CANDIDATE_LIST, output_dir)


def save_keys(spark: SparkSession, keys: list[str], path: str) -> None:
    """Save the key names as a new version, which supersedes earlier ones once fully written."""
    version_dir = filesystem.version_folder(
        path, filesystem.next_version(spark, path), "keys"
    )
    filesystem.write_text(spark, f"{version_dir}/keys.json", json.dumps(keys))
    filesystem.mark_complete(spark, version_dir)


def load_keys(spark: SparkSession, path: str) -> list[str]:
    """Load the key names from the latest complete version at ``path``."""
    versions = filesystem.list_complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no blocking keys have been saved at {path}")
    return json.loads(filesystem.read_text(spark, f"{versions[-1]}/keys.json"))
