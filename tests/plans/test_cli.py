"""End-to-end tests that run the batch jobs through the CLI on real files."""

import json
import shutil

import pytest

from samefirm.cli import main
from samefirm.functions.phonetics import soundex
from samefirm.functions.similarity import edit_similarity
from samefirm.operators.corpus import Corpus
from samefirm.plans.maintenance import read_pool
from samefirm.plans.master_data import crosswalk_table
from samefirm.sources.inputs import load, load_candidate_lists, load_truth
from samefirm.sources.tsv import write_tsv
from samefirm.streaming.pool import current_match_table, normalized_pool_table
from tests.brute_force.linkage import (
    components,
    join_ids,
    parse_id_list,
    sample_by_hash,
)
from tests.brute_force.measures import LogisticProblem, pair_metrics
from tests.compare import assert_rows, collect_rows
from tests.made_up import HEADER


@pytest.fixture
def sources(data_dir):
    return ["--sources", *(f"{data_dir}/train_source{n}.parquet" for n in (1, 2, 3))]


@pytest.fixture
def labels(dataset, tmp_path):
    return ["--label-file", write_tsv(dataset.label_file, str(tmp_path), "labels")]


@pytest.fixture
def command(spark, capsys):
    def run_job(*args):
        main(["--quiet", *map(str, args)], spark)
        return json.loads(capsys.readouterr().out)

    return run_job


def unlabelled_sources(data_dir):
    return [f"{data_dir}/test_source{n}.parquet" for n in (1, 2, 3)]


def create_feed_args(parquet_path, tmp_path):
    (tmp_path / "feed").mkdir()
    shutil.copyfile(parquet_path, tmp_path / "feed/first.parquet")
    return ["--feed", tmp_path / "feed"]


def expected_id_lists(labelled, pairs):
    return [(key, join_ids(ids)) for key, ids in labelled.per_anchor(pairs).items()]


def test_resolve_from_tsv_overwrites_stale_output(
    spark, command, dataset, labelled, tmp_path
):
    source_paths = [
        write_tsv(df, str(tmp_path), f"s{n}") for n, df in enumerate(dataset.sources)
    ]
    stale_file = tmp_path / "out/matching_results/part-stale.csv"
    stale_file.parent.mkdir(parents=True)
    stale_file.write_text("left by a run that stopped")
    report = command(
        "resolve",
        "--sources",
        *source_paths,
        "--multi-line",
        "--output-dir",
        tmp_path / "out",
    )

    candidates = labelled.candidates()
    assert report["n_anchors"] == len(labelled.anchors)
    assert report["n_candidate_pairs"] == len(candidates)
    assert report["n_matched_anchors"] == len(
        {anchor for anchor, _ in labelled.resolved}
    )
    candidates_df = load_candidate_lists(spark, report["candidates_path"])
    assert_rows(candidates_df, expected_id_lists(labelled, candidates))
    assert_rows(
        load_truth(spark, report["matches_path"]),
        expected_id_lists(labelled, labelled.resolved),
    )


def test_resolve_writes_one_row_per_pair(spark, command, sources, labelled, tmp_path):
    report = command("resolve", *sources, "--as-pairs", "--output-dir", tmp_path)
    assert report["n_candidate_pairs"] == len(labelled.candidates())
    candidates_df = load_candidate_lists(spark, report["candidates_path"])
    assert_rows(candidates_df, labelled.pair_rows(labelled.candidates()))
    matches_df = load_truth(spark, report["matches_path"])
    assert_rows(matches_df, labelled.pair_rows(labelled.resolved))


def test_downstream_jobs_accept_pair_format(
    spark, command, sources, labelled, tmp_path
):
    output_args = ["--as-pairs", "--output-dir", tmp_path]
    command("candidates", *sources, *output_args)
    command(
        "match",
        *sources,
        "--candidate-file",
        tmp_path / "candidate_pairs",
        *output_args,
    )
    match_file = tmp_path / "matching_results"
    assert_rows(load_truth(spark, match_file), labelled.pair_rows(labelled.resolved))

    report = command(
        "master", *sources, "--match-file", match_file, "--output-dir", tmp_path
    )
    clusters = components(labelled.records, labelled.resolved)
    assert report == {
        "businesses": len({min(members) for members in clusters.values()})
    }
    crosswalk = [(key, min(members)) for key, members in clusters.items()]
    assert_rows(crosswalk_table(spark, str(tmp_path)).read(), crosswalk)


def test_blocking_and_matching_run_as_separate_jobs(
    spark, command, sources, labelled, tmp_path
):
    command("candidates", *sources, "--top-k", 3, "--output-dir", tmp_path)
    match_args = ["--candidate-file", tmp_path / "candidate_pairs", "--threshold", 0.9]
    command("match", *sources, *match_args, "--output-dir", tmp_path)
    expected = expected_id_lists(
        labelled, labelled.matches(labelled.candidates(3), 0.9)
    )
    assert_rows(load_truth(spark, f"{tmp_path}/matching_results"), expected)


def test_training_and_prediction_share_only_the_model(
    spark, command, sources, labels, labelled, tmp_path
):
    model_args = ["--model-path", tmp_path / "model"]
    train_report = command(
        "train", *sources, *labels, *model_args, "--model-type", "logistic"
    )
    candidates = labelled.candidates()
    assert train_report["positive"] == len(candidates & labelled.true_pairs)
    assert train_report["negative"] == len(candidates - labelled.true_pairs)

    report = command("resolve", *sources, *model_args, "--output-dir", tmp_path / "out")
    match_lists = collect_rows(load_truth(spark, report["matches_path"]))
    predicted = {
        (anchor, pool_id)
        for anchor, ids in match_lists
        for pool_id in parse_id_list(ids)
    }
    weights = LogisticProblem(labelled, labelled.split(candidates)[0]).minimiser()
    assert (
        min(pair_metrics(predicted, labelled.matches(candidates, 0.55, weights))[3:])
        > 0.98
    )


def test_validation_reports_missed_examples(
    spark, command, sources, labels, labelled, tmp_path
):
    options = ["--holdout-share", 0.5, "--seed", 7, "--top-k", 0, "--sample-size", 30]
    report = command("validate", *sources, *labels, *options, "--output-dir", tmp_path)
    sample = sorted(
        sample_by_hash(labelled.anchors, len(labelled.anchors) // 2, seed=7)
    )[:30]
    candidates = labelled.per_anchor(labelled.key_pairs())
    missed = [
        (key, join_ids(labelled.truth.get(key, set()) - candidates[key]))
        for key in sample
    ]
    assert report["n_holdout"] == 30
    columns = ["source1_entity_id", "missed_entity_ids"]
    examples_df = load(spark, f"{report['report_path']}/missed_examples", columns)
    assert_rows(examples_df, [row for row in missed if row[1]][:10])


def test_merge_changes_from_tsv(spark, command, dataset, unlabelled, tmp_path):
    changes_df = dataset.changes.where(
        "business_name || business_address NOT RLIKE '[\r\n]'"
    )
    pool_args = [
        "--pool",
        *unlabelled_sources(dataset.data_dir)[1:],
        "--output-dir",
        tmp_path / "out",
    ]
    command(
        "merge",
        *pool_args,
        "--changes",
        write_tsv(changes_df, str(tmp_path), "changes"),
    )
    command(
        "merge", *pool_args, "--changes", f"{dataset.data_dir}/pool_changes.parquet"
    )
    merged = unlabelled.after_changes.pool
    expected = [
        (key, record.source, *record.raw, record.change_id)
        for key, record in merged.items()
    ]
    assert_rows(read_pool(spark, f"{tmp_path}/out"), expected)


def test_follow_changes(spark, command, data_dir, unlabelled, tmp_path):
    feed_args = create_feed_args(f"{data_dir}/pool_changes.parquet", tmp_path)
    source_args = ["--sources", *unlabelled_sources(data_dir)]
    paths = command(
        "follow-changes", *source_args, *feed_args, "--output-dir", tmp_path / "out"
    )
    pool_df = normalized_pool_table(spark, paths["pool"]).read()
    assert_rows(pool_df.select("entity_id"), zip(unlabelled.after_changes.pool))
    matches_df = current_match_table(spark, paths["matches"]).read()
    assert_rows(matches_df, unlabelled.matches_of_changed_records())


def test_load(command, tmp_path):
    (tmp_path / "delivery.tsv").write_text(f"{HEADER}\nS1-1\tUlm\n\tNo Id\nS1-2\n")
    report = command(
        "load", "--lines", tmp_path / "delivery.tsv", "--output-dir", tmp_path / "out"
    )
    assert report == {"records": 2, "quarantined": 1}


def test_load_with_line_breaks(command, tmp_path):
    (tmp_path / "delivery.tsv").write_text(
        f'{HEADER}\nS1-1\t"Ulm\nDairy"\n\t"No\nId"\n'
    )
    path_args = ["--lines", tmp_path / "delivery.tsv", "--output-dir", tmp_path / "out"]
    assert command("load", *path_args, "--multi-line") == {
        "records": 1,
        "quarantined": 2,
    }


def test_block_job_reuses_learned_keys(spark, command, sources, labels, tmp_path):
    report = command(
        "learn-keys", *sources, *labels, "--output-dir", tmp_path / "learned"
    )
    assert report["steps"][0]["n_gained"] > 0
    command(
        "block", *sources, "--keys-path", report["keys_path"], "--output-dir", tmp_path
    )
    expected = collect_rows(
        load_candidate_lists(spark, tmp_path / "learned/candidate_pairs")
    )
    assert_rows(load_candidate_lists(spark, tmp_path / "candidate_pairs"), expected)


def test_identify_counts_records_by_status(command, data_dir, unlabelled, tmp_path):
    pool_args = ["--pool", *unlabelled_sources(data_dir)[1:], "--output-dir", tmp_path]
    change_args = [
        "--changes",
        f"{data_dir}/pool_changes.parquet",
        "--run-label",
        "March-",
    ]
    report = command("identify", *pool_args, *change_args)
    merged = unlabelled.after_changes.pool
    assert sum(report.values()) == len(unlabelled.pool | merged)
    assert report["removed"] == len(unlabelled.pool.keys() - merged)


def test_audited_candidates_stops_once_recall_target_is_met(command, sources, tmp_path):
    options = "--search-recall 0.5 --audit-size 30".split()
    report = command("audited-candidates", *sources, *options, "--output-dir", tmp_path)
    (step,) = report["steps"]
    assert (
        report["meets_target"]
        and step["action"] == "search"
        and 0 < step["n_anchors"] <= 30
    )


def test_training_without_positive_pairs_reports_error(
    command, sources, tmp_path, capsys
):
    (tmp_path / "labels.tsv").write_text("source1_entity_id\tmatched_entity_ids\n")
    with pytest.raises(SystemExit):
        command(
            "train",
            *sources,
            "--label-file",
            tmp_path,
            "--model-path",
            tmp_path / "model",
        )
    assert "needs both labels, but got 0 true" in capsys.readouterr().err
    assert not (tmp_path / "model").exists()


def test_missing_input_or_model_fails_fast(command, sources, tmp_path, monkeypatch):
    monkeypatch.setattr(Corpus, "prepare", lambda *_: pytest.fail("work has started"))
    missing_path = tmp_path / "absent"
    output_args = ["--output-dir", tmp_path]
    for args in (
        ["candidates", *sources[:3], missing_path, *output_args],
        ["resolve", *sources, "--model-path", missing_path, *output_args],
        ["match", *sources, "--candidate-file", sources[1], *output_args],
        ["train", *sources, "--label-file", missing_path, "--model-path", tmp_path],
        ["validate", *sources, "--label-file", sources[1], *output_args],
    ):
        with pytest.raises(SystemExit, match="1"):
            command(*args)
