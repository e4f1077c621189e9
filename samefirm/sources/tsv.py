"""Strict reader and writer for TSV files with a header and one record per line. Values are strings.

Spark's CSV reader applies one header to all files and silently repairs malformed lines. Here each
file has its own header, columns may be in any order, and each malformed line gets an error reason.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    count,
    explode,
    expr,
    forall,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from samefirm.columns import RECORD_COLUMNS
from samefirm.functions.cells import blank_if_missing, has_unclosed_quote, split_cells
from samefirm.operators.skew import join_many_to_one
from samefirm.workspace import materialize

LINE_COLUMNS = ["line_id", "file_name", "line_no", "line_text"]

_BYTE_ORDER_MARK = "\ufeff"
_DIALECT = {"sep": "\t", "header": True, "escape": '"'}
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a text file or directory into numbered lines with ``LINE_COLUMNS``.

    Large files are read in parallel splits. Line numbers are derived from the line counts of the
    preceding splits, so no file has to go through a single task. Unless ``line_sep`` is given,
    LF, CR and CRLF are all treated as line separators.
    """
    lines = materialize(
        _scan_lines(spark, path, line_sep).withColumn("line_id", _scan_row_id()),
        "lines",
    )
    split_keys = ["file_name", "split_start"]
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n_lines"), F.max("line_id").alias("last_id"))
        .select(*split_keys, (running_total - col("last_id")).alias("shift"))
    )
    numbered = lines.join(offsets, split_keys).withColumn(
        "line_no", expr("line_id + shift")
    )
    return numbered.select(*LINE_COLUMNS)


def parse_lines(lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Parse numbered lines and return the data lines with ``columns`` and ``reason`` added.

    Line 1 of each file is its header. Blank lines are skipped. The first of ``columns`` is the
    id. ``reason`` is null for a valid line, and otherwise the first error that applies:

    - ``bad_header``: the file's header does not contain each of ``columns`` exactly once
    - ``bad_quoting``: a quoted cell is not closed, or text follows its closing quote
    - ``too_many_cells``: the line has more cells than the header
    - ``missing_id``: the id is absent, empty or a missing-value marker
    """
    headers = lines.where("line_no = 1").selectExpr("file_name", "line_text AS header")
    layouts = materialize(_resolve_layouts(headers, columns).drop("header"), "headers")
    with_layout = join_many_to_one(
        lines.where("line_no != 1"), layouts, ["file_name"], "left"
    )
    return _parse(with_layout, columns).select(*lines.columns, *columns, "reason")


def read_tsv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from well-formed TSV files; missing values become empty strings.

    An invalid header raises immediately. Other errors are raised lazily, when the line is read.
    """
    lines = _scan_lines(spark, path)
    layouts = validate_headers(_extract_headers(lines, columns[0]), path, columns)
    # Filtering out the header also drops identical lines in the same split, so add those back.
    non_header_lines = join_many_to_one(lines, layouts, ["file_name"]).where(
        "split_start > 0 OR line_text != header"
    )
    repeated_headers = layouts.selectExpr(
        "*", "explode(array_repeat(header, int(n_copies))) AS line_text"
    )
    data_lines = non_header_lines.drop("split_start").unionByName(repeated_headers)
    return fail_on_malformed(_parse(data_lines, columns), col("line_text")).select(
        *columns
    )


def leaves_quotes_open(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted cell, using at most one scan of the files."""
    unclosed_lines = _scan_lines(spark, path).where(
        has_unclosed_quote(col("line_text"))
    )
    return unclosed_lines.limit(1).count() > 0


def validate_headers(
    headers: DataFrame, path: str, columns: Sequence[str]
) -> DataFrame:
    """Return each file's layout. Raise unless every header has each of ``columns`` exactly once."""
    layouts = materialize(_resolve_layouts(headers, columns), "headers")
    first_layout = layouts.orderBy(col("places").isNotNull(), "file_name").first()
    if first_layout is None or first_layout.places is None:
        raise ValueError(
            f"{first_layout.file_name if first_layout else path} needs the columns {list(columns)}"
        )
    return layouts


def fail_on_malformed(parsed: DataFrame, location: Column) -> DataFrame:
    """Add a lazy check that raises on any malformed record, reporting its ``location``."""
    error_message = format_string("%s in %s: %s", "reason", "file_name", location)
    return parsed.where(
        when(col("reason").isNull(), True).otherwise(raise_error(error_message))
    )


def write_tsv(
    df: DataFrame,
    output_dir: str,
    name: str,
    mode: str = "errorifexists",
    mark_success: bool = True,
) -> str:
    """Write part files with headers to ``output_dir/name`` in save ``mode`` and return the path.

    Callers with more files to add should disable ``mark_success`` and write the marker themselves.
    """
    path = f"{output_dir}/{name}"
    df.write.option(_SUCCESS_MARKER_OPTION, mark_success).csv(
        path,
        mode=mode,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )
    return path


def _scan_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    return spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "make_valid_utf8(value) AS line_text",
    )


def _scan_row_id() -> Column:
    """Return a unique row id that is consecutive within each file split."""
    return monotonically_increasing_id()


def _extract_headers(lines: DataFrame, id_column: str) -> DataFrame:
    """Return each file's first line and ``n_copies``, its number of repeats in the first split."""
    header_candidate = when(col("line_text").contains(id_column), col("line_text"))
    return (
        lines.where("split_start = 0")
        .withColumn("position", _scan_row_id())
        .groupBy("file_name", header_candidate)
        .agg(
            F.min(struct("position", "line_text")).alias("first"), count("*").alias("n")
        )
        .groupBy("file_name")
        .agg(
            F.min("first").line_text.alias("header"),
            expr("min_by(n, first) - 1 AS n_copies"),
        )
    )


def _resolve_layouts(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``width`` (column count) and ``places`` (positions of ``columns``; null if invalid)."""
    header_names = col("names")
    required_names = lit(list(columns))

    def appears_once(column: Column) -> Column:
        return size(header_names) - size(array_remove(header_names, column)) == 1

    positions = transform(
        required_names, lambda column: array_position(header_names, column).cast("int")
    )
    header = regexp_replace("header", f"^{_BYTE_ORDER_MARK}", "")
    return headers.withColumn("names", split_cells(header)).select(
        *headers.columns,
        size(header_names).alias("width"),
        when(forall(required_names, appears_once), positions).alias("places"),
    )


def _parse(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse non-blank lines, already joined to their layout, into ``columns`` and ``reason``."""
    # The explode blocks predicate pushdown, which would split each line again in later filters.
    cells = explode(array(split_cells(col("line_text"))))
    selected_cells = transform(
        "places", lambda position: blank_if_missing(try_element_at("cells", position))
    )
    reason = """CASE WHEN places IS NULL THEN 'bad_header'
                     WHEN cells IS NULL THEN 'bad_quoting'
                     WHEN size(cells) > width THEN 'too_many_cells'
                     WHEN wanted[0] = '' THEN 'missing_id' END"""
    return (
        lines.where("trim(line_text) != ''")
        .withColumn("cells", cells)
        .withColumn("wanted", selected_cells)
        .withColumn("reason", expr(reason))
        .withColumns({name: get("wanted", i) for i, name in enumerate(columns)})
    )
