"""Parallel reader for TSV files with line breaks inside quoted cells.

Whether a line starts inside a quoted cell depends on all preceding lines, which is why Spark's
built-in reader parses such a file in a single task. There are only two possible start states,
though, so each block of lines is evaluated under both and summarized in one row. A prefix scan over
those rows resolves each block's actual start state. The result is independent of block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    every,
    expr,
    format_string,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from samefirm.columns import RECORD_COLUMNS
from samefirm.functions.cells import has_unclosed_quote, is_well_quoted
from samefirm.operators.skew import join_many_to_one
from samefirm.sources.tsv import (
    validate_headers,
    fail_on_malformed,
    parse_lines,
    read_lines,
)
from samefirm.workspace import materialize

LINES_PER_BLOCK = 50_000

RECORD_KEY = ["file_name", "record_line_no"]

_BLOCK_KEY = ["file_name", "block"]
# Maps each possible start state of a block to whether it is inside a quoted cell.
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


def mark_records(
    lines: DataFrame,
    ends_with_return: bool = False,
    lines_per_block: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Tag numbered lines with ``record_line_no`` (their record's first line) and ``ends_inside``.

    A quoted cell extends to its closing quote or the end of the file, but line 1 is always its own
    record. Set ``ends_with_return`` if lines may retain the carriage return of a CRLF ending; it
    is then stripped unless it is inside quotes.
    """
    text = col("line_text")
    is_data = col("line_no") != 1
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    transitions = lines.select(
        "file_name",
        "line_no",
        "line_text",
        expr(f"line_no DIV {lines_per_block}").alias("block"),
        (is_data & has_unclosed_quote(text)).alias("open_if_outside"),
        (is_data & has_unclosed_quote(concat(lit('"'), text))).alias("open_if_inside"),
    )

    def find_record_start(state: str, is_inside: bool) -> Column:
        begins_inside = lag(f"open_if_{state}", 1, is_inside).over(block_window)
        return F.max(when(~begins_inside, col("line_no"))).over(block_window)

    record_starts = {
        f"start_if_{state}": find_record_start(state, is_inside)
        for state, is_inside in _INITIAL_QUOTE_STATES.items()
    }
    line_states = materialize(
        _accumulate_quote_state(transitions, block_window).withColumns(record_starts),
        "followed-lines",
    )
    block_start_states = materialize(
        _compute_block_start_states(line_states), "block-beginnings"
    )

    ends_inside = _select_by_start_state("open")
    if ends_with_return:
        text = when(~ends_inside & text.endswith("\r"), left(text, length(text) - 1))
    return join_many_to_one(line_states, block_start_states, _BLOCK_KEY).select(
        "file_name",
        coalesce(_select_by_start_state("start"), "earlier_start").alias(
            "record_line_no"
        ),
        "line_no",
        coalesce(text, "line_text").alias("line_text"),
        ends_inside.alias("ends_inside"),
    )


def parse_records(
    marked_lines: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Parse marked lines into one row per record, with ``n_lines``, ``reason`` and ``columns``.

    ``line_no`` is the record's first line. Malformed records have null cells and a reason from
    :func:`parse_lines`. Quoting is validated line by line, so an unclosed quote does not collect
    the rest of its file into a single task.
    """
    is_first = expr("line_no = record_line_no")
    is_open = col("ends_inside")
    single_line_df = marked_lines.where(is_first & ~is_open).selectExpr(
        *RECORD_KEY, "1L AS n_lines", "line_text"
    )
    multiline_df = marked_lines.where(~is_first | is_open)

    balanced_line = concat_ws("", when(~is_first, '"'), "line_text", when(is_open, '"'))
    is_well_formed = (every(is_well_quoted(balanced_line)) & ~every(is_open)).alias(
        "is_whole"
    )
    record_stats = multiline_df.groupBy(*RECORD_KEY).agg(
        count("*").alias("n_lines"), is_well_formed
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))
    # Keep only the first line of a badly quoted record; its unclosed quote flags it as malformed.
    reassembled_df = (
        join_many_to_one(
            multiline_df, materialize(record_stats, "long-records"), RECORD_KEY
        )
        .where(col("is_whole") | is_first)
        .groupBy(*RECORD_KEY, "n_lines")
        .agg(array_join(sorted_lines["line_text"], "\n"))
    )
    parsed_df = parse_lines(
        single_line_df.union(reassembled_df).withColumnRenamed(
            RECORD_KEY[1], "line_no"
        ),
        columns,
    )
    cells = (when(col("reason").isNull(), col(name)).alias(name) for name in columns)
    return parsed_df.select("file_name", "line_no", "n_lines", "reason", *cells)


def read_marked_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder, splitting lines on LF only, and apply :func:`mark_records`."""
    return mark_records(read_lines(spark, path, "\n"), ends_with_return=True)


def read_multiline_tsv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read files like :func:`read_tsv`, but allow line breaks inside quoted cells."""
    marked_lines = read_marked_lines(spark, path)
    headers = marked_lines.where("line_no = 1").selectExpr(
        "file_name", "line_text AS header"
    )
    validate_headers(headers, path, columns)
    line_range = format_string(
        "lines %d to %d", "line_no", expr("line_no + n_lines - 1")
    )
    return fail_on_malformed(parse_records(marked_lines, columns), line_range).select(
        *columns
    )


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-step quote transitions into the cumulative quote state over ``window``.

    Each step preserves the state, toggles it, or sets it to a constant. The cumulative state is
    therefore the most recently set value with all subsequent toggles applied.
    """
    if_outside = col("open_if_outside")
    if_inside = col("open_if_inside")
    toggle_parity = count_if(if_outside & ~if_inside).over(window) % 2 == 1
    reset_value = when(if_outside == if_inside, if_outside != col("flipped"))
    last_reset = last(reset_value, ignorenulls=True).over(window)
    state_columns = {
        f"open_if_{state}": coalesce(last_reset, lit(is_inside)) != col("flipped")
        for state, is_inside in _INITIAL_QUOTE_STATES.items()
    }
    return (
        steps.withColumn("flipped", toggle_parity)
        .withColumns(state_columns)
        .drop("flipped")
    )


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Compute each block's ``begins_inside`` flag and last preceding record start, ``earlier_start``."""
    state_columns = [
        f"{prefix}_if_{state}"
        for prefix in ("open", "start")
        for state in _INITIAL_QUOTE_STATES
    ]
    blocks = line_states.groupBy(*_BLOCK_KEY).agg(
        max_by(struct(*state_columns), "line_no").alias("last")
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        _accumulate_quote_state(blocks.select(*_BLOCK_KEY, "last.*"), file_window)
        .withColumn("begins_inside", lag("open_if_outside", 1, False).over(file_window))
        .withColumn(
            "earlier_start",
            F.max(_select_by_start_state("start")).over(preceding_window),
        )
        .select(*_BLOCK_KEY, "begins_inside", "earlier_start")
    )


def _select_by_start_state(prefix: str) -> Column:
    return expr(f"if(begins_inside, {prefix}_if_inside, {prefix}_if_outside)")
