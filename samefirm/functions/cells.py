"""Column expressions for parsing a TSV line into cells."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Missing-value markers written by spreadsheets and dataframe tools, matched against the whole cell.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"|(?!")[^\t]*+'


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells, or return null if its quoting is malformed.

    A cell that starts with a double quote extends to its closing quote, may contain tabs, and
    escapes embedded quotes by doubling them. All other quotes and backslashes are literal.
    """
    terminated_line = concat(line, lit("\t"))
    cells = transform(
        regexp_extract_all(terminated_line, lit(rf"({_CELL_PATTERN})\t")), _unquote
    )
    return when(~line.contains('"'), split(line, "\t")).when(
        is_well_quoted(line), cells
    )


def is_well_quoted(line: Column) -> Column:
    """Return whether every quoted cell in a line is closed, with no text after the closing quote."""
    return concat(line, lit("\t")).rlike(rf"\A(?:(?:{_CELL_PATTERN})\t)*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether a line ends inside a quoted cell.

    Text between a closing quote and the next tab is treated as part of the same cell.
    """
    closed_cells_pattern = rf'(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^\t]*+\t)*+'
    return line.contains('"') & line.rlike(
        rf"\A{closed_cells_pattern}{_OPEN_QUOTE_PATTERN}\z"
    )


def blank_if_missing(cell: Column) -> Column:
    """Replace nulls and missing-value markers with an empty string."""
    return when(~cell.isin(*MISSING_MARKERS), cell).otherwise("")
