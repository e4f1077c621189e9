"""Run a record-linkage job from the command line. Each job prints its report as JSON."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from samefirm.columns import COUNTRY
from samefirm.functions.measures import SIMILARITIES, PHONETIC_ENCODERS
from samefirm.operators.changes import CHANGE_SCHEMA
from samefirm.operators.corpus import Corpus
from samefirm.operators.key_learning import PAIR_BUDGET
from samefirm.operators.learning import MODEL_TYPES, TREES
from samefirm.operators.neighbours import TOP_K
from samefirm.operators.resolver import THRESHOLD
from samefirm.operators.search_audit import AUDIT_SIZE
from samefirm.operators.splits import HOLDOUT_FRACTION, SEED
from samefirm.operators.totals import ALL_COUNTRIES
from samefirm.operators.word_search import WordSearch
from samefirm.plans import (
    business_ids,
    comparison,
    ingest,
    learned_blocking,
    maintenance,
    prediction,
    resumable,
    training,
    validation,
)
from samefirm.plans.audited_blocking import (
    MAX_STEPS,
    SEARCH_RECALL,
    block_to_recall_target,
)
from samefirm.plans.master_data import build_master_table
from samefirm.session import build_session
from samefirm.sources.inputs import MultiLineTsv, Sources, load_pool
from samefirm.streaming.anchors import resolve_anchors
from samefirm.streaming.change_feed import monitor_feed, normalize_changes
from samefirm.streaming.feeds import RECORD_SCHEMA, await_all, read_feed
from samefirm.streaming.pool import maintain_matches, maintain_pool

# Each option maps to the job parameter of the same name.
_OPTIONS = {
    "sources": {
        "nargs": 3,
        "required": True,
        "metavar": ("ANCHORS", "SOURCE2", "SOURCE3"),
        "help": "each a path to tab-separated or Parquet files, or table:<name>",
    },
    "multi-line": {
        "action": "store_true",
        "help": "quoted cells are known to hold line breaks",
    },
    "pool": {
        "nargs": 2,
        "required": True,
        "metavar": ("SOURCE2", "SOURCE3"),
        "help": "the pool",
    },
    "changes": {"required": True, "help": "upserts and deletes of pool records"},
    "feed": {"required": True, "help": "the folder in which Parquet files arrive"},
    "interval": {"help": "keep running with a batch this often, such as '1 minute'"},
    "lines": {"required": True, "help": "a delivered file, or a folder of them"},
    "label-file": {"required": True, "help": "the true matches of the anchors"},
    "candidate-file": {"required": True, "help": "the candidates of the anchors"},
    "match-file": {"required": True, "help": "the matches of the anchors"},
    "output-dir": {"required": True, "help": "the folder to write into"},
    "as-pairs": {
        "action": "store_true",
        "help": "write one row per pair, not per anchor",
    },
    "model-path": {"help": "the folder of the saved matcher"},
    "model-type": {"choices": MODEL_TYPES, "default": TREES, "help": "the learner"},
    "top-k": {
        "type": int,
        "default": TOP_K,
        "help": "neighbours per anchor and pool source",
    },
    "approximate": {
        "action": "store_true",
        "help": "search for neighbours approximately",
    },
    "window": {
        "type": int,
        "default": WordSearch.window,
        "help": "breadth of that search",
    },
    "refinements": {
        "type": int,
        "default": 0,
        "help": "its passes over neighbours' neighbours",
    },
    "search-recall": {
        "type": float,
        "default": SEARCH_RECALL,
        "help": "of the close neighbours",
    },
    "max-steps": {
        "type": int,
        "default": MAX_STEPS,
        "help": "searches and refinements to try",
    },
    "audit-size": {
        "type": int,
        "default": AUDIT_SIZE,
        "help": "anchors to search exactly",
    },
    "sounds": {
        "choices": PHONETIC_ENCODERS,
        "default": "metaphone",
        "help": "the sound code of names",
    },
    "similarity": {
        "choices": SIMILARITIES,
        "default": "jaro_winkler",
        "help": "of two spellings",
    },
    "recall-target": {
        "type": float,
        "default": validation.RECALL_TARGET,
        "help": "to aim for",
    },
    "pair-budget": {
        "type": float,
        "default": PAIR_BUDGET,
        "help": "a key's pairs per anchor",
    },
    "keys-path": {"required": True, "help": "the folder of the learned blocking keys"},
    "run-label": {
        "required": True,
        "help": "the prefix of the business ids that this run makes",
    },
    "threshold": {
        "type": float,
        "default": THRESHOLD,
        "help": "the lowest score that matches",
    },
    "max-matches": {"type": int, "help": "the most matches that an anchor keeps"},
    "max-countries": {
        "type": int,
        "help": "stop after this many countries, largest first",
    },
    "weights": {
        "type": json.loads,
        "help": "a JSON object that replaces the rule weights",
    },
    "validation-share": {
        "type": float,
        "default": HOLDOUT_FRACTION,
        "help": "anchors to hold out",
    },
    "holdout-share": {
        "type": float,
        "default": HOLDOUT_FRACTION,
        "help": "anchors to hold out",
    },
    "sample-size": {"type": int, "help": "try only this many of the held-out anchors"},
    "seed": {
        "type": int,
        "default": SEED,
        "help": "the seed of the split and of the learner",
    },
}
_SOURCE_OPTIONS = "sources multi-line"
_SEARCH_OPTIONS = "top-k approximate window refinements"
_BLOCKING_OPTIONS = f"{_SOURCE_OPTIONS} {_SEARCH_OPTIONS} sounds"
_SCORING_OPTIONS = "similarity threshold max-matches weights model-path"
_HOLDOUT_OPTIONS = "holdout-share seed"


def _collect_as_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def _load(spark: SparkSession, lines: str, output_dir: str, multi_line: bool) -> dict:
    """Load delivered files into a record table and a quarantine table."""
    load = ingest.load_multiline_deliveries if multi_line else ingest.load_deliveries
    load(spark, lines, output_dir)
    delivery = ingest.read_deliveries(spark, output_dir)
    return {
        "records": delivery.records.count(),
        "quarantined": delivery.quarantine.count(),
    }


def _candidates(spark: SparkSession, **options) -> dict:
    """Write the candidate file."""
    return {"rows_written": prediction.generate_candidates(spark, **options).count()}


def _write_audited_candidates(spark: SparkSession, **options) -> dict:
    """Write the candidate file, refining an approximate search until it meets the recall target."""
    report = block_to_recall_target(spark, **options)
    steps = _collect_as_dicts(
        report.steps.where(report.steps[COUNTRY] == ALL_COUNTRIES).orderBy("step")
    )
    return {
        "steps": steps,
        "meets_target": report.meets_target,
        "audit_path": report.audit_path,
    }


def _resolve(spark: SparkSession, **options) -> dict:
    """Write the candidate file and the match file."""
    return prediction.resolve_entities(spark, **options).totals._asdict()


def _resume(
    spark: SparkSession,
    sources: Sources,
    output_dir: str,
    max_countries: int | None,
    as_pairs: bool,
    **settings,
) -> dict:
    """Resolve entities for the countries not yet in the output directory."""
    resolver = prediction.load_resolver(spark, **settings)
    n_countries = resumable.resolve_by_country(
        spark,
        sources,
        output_dir,
        resolver,
        max_countries=max_countries,
        as_pairs=as_pairs,
    )
    return {"countries_completed": n_countries}


def _match(spark: SparkSession, **options) -> dict:
    """Score a candidate file and write the match file."""
    return {"rows_written": prediction.match_candidate_file(spark, **options).count()}


def _build_master_table(spark: SparkSession, **options) -> dict:
    """Merge matched records into a master table and write its crosswalk."""
    return {"businesses": build_master_table(spark, **options).count()}


def _train(spark: SparkSession, **options) -> dict:
    """Train a matcher and save it."""
    report = training.train_matcher(spark, **options)
    return report.counts._asdict() | {
        "validation": _collect_as_dicts(report.validation_table()),
        "best_threshold": _collect_as_dicts(report.threshold_table().where("is_best"))[
            0
        ],
    }


def _validate(spark: SparkSession, **options) -> dict:
    """Measure blocking recall on held-out anchors."""
    report = validation.validate_blocking(spark, **options)
    return _collect_as_dicts(report.summary())[0] | {"report_path": report.path}


def _compare(spark: SparkSession, **options) -> list[dict]:
    """Evaluate blocking and matching with each phonetic encoder and similarity measure."""
    return _collect_as_dicts(comparison.compare_measures(spark, **options))


def _learn_keys(spark: SparkSession, **options) -> dict:
    """Learn exact blocking keys from labels, save them and write their candidates."""
    report = learned_blocking.learn_blocking_keys(spark, **options)
    steps = _collect_as_dicts(report.table())
    return {
        "steps": steps,
        "meets_target": report.meets_target,
        "keys_path": report.keys_path,
    }


def _block(spark: SparkSession, **options) -> dict:
    """Write the candidate file using learned blocking keys."""
    return {
        "rows_written": learned_blocking.block_with_saved_keys(spark, **options).count()
    }


def _merge(
    spark: SparkSession, pool: Sequence[str], changes: str, output_dir: str
) -> dict:
    """Merge changes into the stored pool, initializing it from the sources on the first run."""
    if not maintenance.pool_table(spark, output_dir).exists():
        maintenance.store_pool(spark, *pool, output_dir)
    return {
        "records_named": maintenance.merge_pool_changes(
            spark, changes, output_dir
        ).count()
    }


def _assign_stable_ids(
    spark: SparkSession,
    pool: Sequence[str],
    changes: str,
    output_dir: str,
    run_label: str,
) -> dict:
    """Merge changes into the stored pool, keeping business ids stable."""
    if not maintenance.pool_table(spark, output_dir).exists():
        maintenance.store_pool(spark, *pool, output_dir)
    if not business_ids.crosswalk_table(spark, output_dir).exists():
        business_ids.assign_business_ids(spark, output_dir, output_dir)
    records = business_ids.update_business_ids(
        spark, output_dir, output_dir, changes, run_label
    )
    return dict(records.groupBy("status").count().collect())


def _stream_changes(
    spark: SparkSession,
    sources: Sources,
    feed: str,
    output_dir: str,
    interval: str | None,
    **settings,
) -> dict:
    """Update normalized changes, daily counts, the pool and its matches from a change feed."""
    sources = sources.load(spark)
    resolver = prediction.load_resolver(spark, **settings)
    changes = read_feed(spark, feed, CHANGE_SCHEMA)
    initial_pool = load_pool(spark, sources.source2, sources.source3)
    corpus = Corpus.prepare(*sources, sounds=resolver.sounds)
    paths = {
        name: f"{output_dir}/{name}"
        for name in ("changes", "counts", "pool", "matches")
    }
    await_all(
        *normalize_changes(changes, paths["changes"], interval),
        monitor_feed(changes, paths["counts"], interval),
        maintain_pool(changes, initial_pool, paths["pool"], interval),
        maintain_matches(changes, corpus, paths["matches"], resolver, interval),
    )
    return paths


def _stream_anchors(
    spark: SparkSession,
    pool: Sequence[str],
    feed: str,
    output_dir: str,
    interval: str | None,
    as_pairs: bool,
    **settings,
) -> dict:
    """Resolve a stream of anchors against a static pool."""
    pool_df = load_pool(spark, *pool)
    resolver = prediction.load_resolver(spark, **settings)
    anchors = read_feed(spark, feed, RECORD_SCHEMA)
    await_all(
        resolve_anchors(anchors, pool_df, output_dir, resolver, interval, as_pairs)
    )
    return {"results": output_dir}


_JOBS = {
    "load": (_load, "lines multi-line output-dir"),
    "candidates": (_candidates, f"{_BLOCKING_OPTIONS} output-dir as-pairs"),
    "audited-candidates": (
        _write_audited_candidates,
        f"{_SOURCE_OPTIONS} top-k sounds output-dir search-recall max-steps audit-size seed",
    ),
    "resolve": (
        _resolve,
        f"{_BLOCKING_OPTIONS} output-dir as-pairs {_SCORING_OPTIONS}",
    ),
    "resume": (
        _resume,
        f"{_BLOCKING_OPTIONS} output-dir as-pairs max-countries {_SCORING_OPTIONS}",
    ),
    "match": (
        _match,
        f"{_SOURCE_OPTIONS} candidate-file output-dir as-pairs sounds {_SCORING_OPTIONS}",
    ),
    "master": (_build_master_table, f"{_SOURCE_OPTIONS} match-file output-dir"),
    "train": (
        _train,
        f"{_BLOCKING_OPTIONS} similarity label-file model-path model-type validation-share seed",
    ),
    "validate": (
        _validate,
        f"{_BLOCKING_OPTIONS} label-file output-dir {_HOLDOUT_OPTIONS} sample-size",
    ),
    "compare": (
        _compare,
        f"{_SOURCE_OPTIONS} {_SEARCH_OPTIONS} label-file output-dir threshold",
    ),
    "learn-keys": (
        _learn_keys,
        f"{_SOURCE_OPTIONS} label-file output-dir recall-target pair-budget {_HOLDOUT_OPTIONS}",
    ),
    "block": (_block, f"{_SOURCE_OPTIONS} keys-path output-dir"),
    "merge": (_merge, "pool changes output-dir"),
    "identify": (_assign_stable_ids, "pool changes output-dir run-label"),
    "follow-changes": (
        _stream_changes,
        f"{_SOURCE_OPTIONS} feed output-dir interval sounds {_SCORING_OPTIONS}",
    ),
    "follow-anchors": (
        _stream_anchors,
        f"pool feed output-dir as-pairs interval {_SEARCH_OPTIONS} sounds {_SCORING_OPTIONS}",
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("samefirm", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log no progress")
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            argument = subparser.add_argument(f"--{option}", **_OPTIONS[option])
            argument.required |= (name, option) == ("train", "model-path")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line, creating a Spark session if none is given."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("samefirm").setLevel(
        "WARNING" if options.pop("quiet") else "INFO"
    )
    if "sources" in options:
        input_type = MultiLineTsv if options.pop("multi_line") else str
        options["sources"] = Sources(*map(input_type, options["sources"]))
    if "window" in options:
        window = options.pop("window")
        refinements = options.pop("refinements")
        if window < 1 or refinements < 0:
            parser.error("the window must be positive and the refinements not negative")
        options["approximate"] = options["approximate"] and WordSearch(
            window, refinements=refinements
        )
    for name, measures in {
        "sounds": PHONETIC_ENCODERS,
        "similarity": SIMILARITIES,
    }.items():
        if name in options:
            options[name] = measures[options[name]]
    try:
        report = job(spark or build_session(), **options)
    except (OSError, ValueError, SparkRuntimeException) as error:
        parser.exit(1, f"samefirm: {error}\n")
    print(json.dumps(report, indent=2))
