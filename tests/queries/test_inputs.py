"""Tests for input loading, validation and profiling queries against brute-force references."""

import csv
from collections import Counter

import pytest

from samefirm.columns import RECORD_COLUMNS
from samefirm.functions.cells import MISSING_MARKERS
from samefirm.queries import inputs
from tests.brute_force.linkage import grouped, parse_id_list, sample_by_hash
from tests.compare import assert_rows, collect_rows


def parse_tsv_line(line):
    try:
        return next(csv.reader([line], delimiter="\t", strict=True))
    except csv.Error:
        return None


@pytest.fixture(scope="module")
def parsed_lines(labelled):
    """Return each data line with its error code (None if valid) and its four field values."""
    lines = labelled.table("source_file_lines")
    headers = {
        line["file_name"]: parse_tsv_line(line["line_text"].removeprefix("\ufeff"))
        for line in lines
        if line["line_no"] == 1
    }
    parsed = []
    for line in lines:
        if line["line_no"] == 1 or not line["line_text"].strip(" "):
            continue
        header, cells = headers.get(line["file_name"]) or [], parse_tsv_line(
            line["line_text"]
        )
        fields = {
            name: cell
            for name, cell in zip(header, cells or [])
            if cell not in MISSING_MARKERS
        }
        errors = {
            "bad_header": any(header.count(name) != 1 for name in RECORD_COLUMNS),
            "bad_quoting": cells is None,
            "too_many_cells": len(cells or []) > len(header),
            "missing_id": not fields.get("entity_id"),
        }
        error = next(filter(errors.get, errors), None)
        parsed.append((line, error, [fields.get(name, "") for name in RECORD_COLUMNS]))
    return parsed


def test_read_records(run, parsed_lines):
    expected = [
        (line["line_id"], line["file_name"], *values)
        for line, error, values in parsed_lines
        if not error
    ]
    assert_rows(run(inputs.read_records), expected)


def test_quarantine_bad_lines(run, parsed_lines):
    expected = [(*line.values(), error) for line, error, _ in parsed_lines if error]
    assert_rows(run(inputs.quarantine_bad_lines), expected)


def test_read_ground_truth(run, labelled):
    expected = [
        (anchor, sorted(ids), len(ids)) for anchor, ids in labelled.truth.items()
    ]
    assert_rows(run(inputs.read_ground_truth), expected)


def test_audit_ground_truth(run, labelled):
    anchors_per_record = Counter(pool_id for _, pool_id in labelled.true_pairs)
    expected = [
        (anchor, "", "no_truth_row")
        for anchor in labelled.anchors - labelled.truth.keys()
    ]
    for pair in labelled.true_pairs:
        left = labelled.anchors.get(pair[0])
        right = labelled.pool.get(pair[1])
        problems = {
            "unknown_anchor": not left,
            "unknown_record": not right,
            "country_differs": left
            and right
            and left.country_norm != right.country_norm,
            "shared_record": anchors_per_record[pair[1]] > 1,
        }
        expected += [(*pair, problem) for problem in filter(problems.get, problems)]
    assert_rows(run(inputs.audit_ground_truth), expected)


def test_find_candidate_file_errors(run, labelled):
    rows = grouped(
        labelled.table("proposed_candidates"), lambda row: row["source1_entity_id"]
    )
    expected = []
    for key in rows.keys() | labelled.anchors:
        ids = [
            pool_id
            for row in rows[key]
            for pool_id in parse_id_list(row["candidate_entity_ids"])
        ]
        unknown_ids = [pool_id for pool_id in set(ids) if pool_id not in labelled.pool]
        checks = (
            key in labelled.anchors,
            len(rows[key]),
            len(ids) - len(set(ids)),
            len(unknown_ids),
        )
        if checks != (True, 1, 0, 0):
            expected.append((key, *checks))
    assert_rows(run(inputs.find_candidate_file_errors), expected)


def test_union_sources(run, labelled):
    expected = [
        (key, record.source, *record.raw) for key, record in labelled.pool.items()
    ]
    assert_rows(run(inputs.union_sources), expected)


def test_country_partitions(run, labelled):
    expected = []
    for country, records in grouped(
        labelled.records.values(), lambda r: r.country_norm
    ).items():
        n = Counter(record.source for record in records)
        if n["S1"]:
            expected.append(
                (country, n["S1"], n["S2"], n["S3"], n["S1"] * (n["S2"] + n["S3"]))
            )
    assert_rows(run(inputs.country_partitions), expected)


def test_profile_sources(run, labelled):
    row_counts = Counter(row["entity_id"] for row in labelled.rows)
    groups = grouped(labelled.records.values(), lambda r: (r.source, r.country_norm))
    expected = [
        (
            *group,
            sum(row_counts[r.entity_id] for r in records),
            len(records),
            sum(not r.name_core for r in records),
            sum(not r.addr_norm for r in records),
            sum(not r.sorted_key and not r.phonetic_key for r in records),
            sum(bool(r.postal_code) for r in records),
            sum(bool(r.state) for r in records),
        )
        for group, records in groups.items()
    ]
    assert_rows(run(inputs.profile_sources), expected)


def test_approx_key_counts_are_within_five_percent(run, labelled):
    records_by_country = grouped(labelled.pool.values(), lambda r: r.country_norm)
    records_by_country[""] = labelled.pool.values()
    rows = collect_rows(run(inputs.approx_key_counts))
    assert len({row[:2] for row in rows}) == len(rows) == 5 * len(records_by_country)
    for field, country, n_non_empty, n_distinct in rows:
        values = [
            getattr(r, field) for r in records_by_country[country] if getattr(r, field)
        ]
        assert n_non_empty == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_name_tokens(run, unlabelled):
    expected = []
    for country, records in grouped(
        unlabelled.pool.values(), lambda r: r.country_norm
    ).items():
        counts = Counter(
            t for r in records for t in set(r.name_core.split()) if len(t) > 1
        )
        expected += [
            (country, t, n, len(records))
            for t, n in counts.items()
            if 100 * n >= len(records)
        ]
    assert_rows(run(inputs.frequent_name_tokens), expected)


def test_holdout_split(run, labelled):
    holdout_ids = sample_by_hash(labelled.anchors, len(labelled.anchors) // 5)
    assert_rows(
        run(inputs.holdout_split),
        [(key, key in holdout_ids) for key in labelled.anchors],
    )


def test_development_truth(run, labelled):
    sample = sorted(sample_by_hash(labelled.anchors, len(labelled.anchors) // 5))[:500]
    ground_truth = {key: (sorted(ids), len(ids)) for key, ids in labelled.truth.items()}
    expected = [(key, *ground_truth.get(key, (None, None))) for key in sample]
    assert_rows(run(inputs.development_truth), expected)


def test_grouped_split(run, labelled):
    splits = zip(("train", "validation"), labelled.split(labelled.usable))
    expected = [(*pair, split) for split, pairs in splits for pair in pairs]
    assert_rows(run(inputs.grouped_split), expected)
