"""Tests for parsing files with line breaks in quoted fields. Malformed lines are synthetic."""

import random

import pytest
from pyspark.sql.functions import element_at, least, lit, substring_index

from samefirm.columns import RECORD_COLUMNS
from samefirm.plans.ingest import (
    load_deliveries,
    load_multiline_deliveries,
    read_deliveries,
)
from samefirm.sources import multiline
from samefirm.sources.inputs import load
from tests.brute_force.files import parse_numbered_lines
from tests.compare import assert_rows, collect_rows
from tests.made_up import RAW_FILES, HEADER

LINES_SCHEMA = "file_name string, line_no long, line_text string"
FRAGMENTS = ['"', '"', '""', "\t", '\t"', '"\t', "S1-7", "a", " ", "NA", "\r.", "\\"]


def generate_random_lines(seed, num_lines):
    rng = random.Random(seed)
    return [
        HEADER,
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(5)))
            for _ in range(num_lines)
        ),
    ]


FILES = RAW_FILES | {
    "spanning.tsv": [
        HEADER,
        'S1-1\t"Ulm\r',
        "",
        '  ""Best""',
        '"\t"1 Oak',
        'Rd"\tUS',
        " ",
        "S1-2",
    ],
    "stray.tsv": [HEADER, 'S1-1\t"Ulm', 'Dairy" and "more\t"1 Oak', 'Rd"', "S1-2\tVel"],
    "open.tsv": [HEADER, "S1-1\tUlm", 'S1-2\t"never', *["S1-3\tswallowed"] * 30, ""],
    "noise.tsv": generate_random_lines("long", 1500),
    **{f"noise-{n}.tsv": generate_random_lines(n, 12) for n in range(40)},
}
EXPECTED = [
    (name, *record)
    for name in FILES
    for record in parse_numbered_lines(dict(enumerate(FILES[name], 1)))
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, *line) for name in FILES for line in enumerate(FILES[name], 1)]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), LINES_SCHEMA)


def test_brute_force_parser_matches_known_results():
    assert [
        row[1:]
        for row in EXPECTED
        if row[0] in ("spanning.tsv", "stray.tsv", "open.tsv")
    ] == [
        (2, 5, None, "S1-1", 'Ulm\r\n\n  "Best"\n', "1 Oak\nRd", "US"),
        (8, 1, None, "S1-2", "", "", ""),
        (2, 3, "bad_quoting", None, None, None, None),
        (5, 1, None, "S1-2", "Vel", "", ""),
        (2, 1, None, "S1-1", "Ulm", "", ""),
        (3, 32, "bad_quoting", None, None, None, None),
    ]


@pytest.mark.parametrize("lines_per_block", [1, 7, 100_000])
def test_parsed_records_are_independent_of_block_size(lines, lines_per_block):
    marked_df = multiline.mark_records(lines, lines_per_block=lines_per_block)
    assert_rows(multiline.parse_records(marked_df), EXPECTED)


@pytest.mark.parametrize("split_bytes", [500, 10**8])
def test_loads_files_across_input_splits_and_quarantines_invalid_lines(
    spark, tmp_path, set_conf, no_broadcast, split_bytes
):
    (tmp_path / "in").mkdir()
    for name in FILES.keys() - {"header only.tsv"}:
        (tmp_path / "in" / name).write_bytes(
            "".join(f"{line}\n" for line in FILES[name]).encode()
        )
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    set_conf("spark.sql.files.openCostInBytes", 1)
    parsed_df = load_multiline_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    parsed_df, records_df, quarantine_df = (
        df.withColumn("file_name", substring_index("file_name", "/", -1))
        for df in (parsed_df, *read_deliveries(spark, f"{tmp_path}/out"))
    )
    assert_rows(parsed_df, EXPECTED)
    assert_rows(records_df, [row[:3] + row[4:] for row in EXPECTED if not row[3]])
    invalid_lines = [
        (name, first_line_no, line_no, FILES[name][line_no - 1], reason)
        for name, first_line_no, n_lines, reason, *_ in EXPECTED
        for line_no in range(first_line_no, first_line_no + n_lines)
        if reason
    ]
    assert_rows(quarantine_df, invalid_lines)


def test_carriage_return_ends_line_only_outside_quotes(spark, tmp_path):
    text = f'\ufeff{HEADER}\r\nS1-1\t"a\r\nb\rc"\t\t"US"\r\n\r\nS1-2\tVel\t\tUS\r\n'
    (tmp_path / "source.tsv").write_bytes(text.encode())
    expected = [("S1-1", "a\r\nb\rc", "", "US"), ("S1-2", "Vel", "", "US")]
    assert_rows(load(spark, str(tmp_path), RECORD_COLUMNS), expected)


def test_unclosed_quote_does_not_aggregate_continuation_lines(spark, monkeypatch):
    text_col = element_at(
        lit([HEADER, 'S1-1\t"open', "more"]), least("id", lit(3)).cast("int")
    )
    lines_df = spark.range(1, 200_001).select(lit("huge.tsv"), "id", text_col)
    captured_dfs = []
    parse_lines = multiline.parse_lines
    monkeypatch.setattr(
        multiline,
        "parse_lines",
        lambda *args: captured_dfs.append(args[0]) or parse_lines(*args),
    )
    marked_df = multiline.mark_records(
        lines_df.toDF("file_name", "line_no", "line_text")
    )
    parsed_df = multiline.parse_records(marked_df)
    assert collect_rows(parsed_df.select("line_no", "n_lines", "reason")) == [
        (2, 199_999, "bad_quoting")
    ]
    assert_rows(captured_dfs[0].select("line_text"), [(HEADER,), ('S1-1\t"open',)])


def test_rejects_missing_files_and_mismatched_table_type(spark, lines, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_multiline_deliveries(spark, f"{tmp_path}/absent.tsv", f"{tmp_path}/out")
    assert load_multiline_deliveries(spark, lines.limit(0), f"{tmp_path}/out").isEmpty()
    with pytest.raises(ValueError, match="other kind"):
        load_deliveries(
            spark, lines.limit(0).withColumn("line_id", lit(1)), f"{tmp_path}/out"
        )
