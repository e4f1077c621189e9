"""Helpers for comparing DataFrames with expected rows computed in pure Python."""

import math


def collect_rows(df):
    """Collect the rows of a DataFrame as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (collect_rows(df), expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row):
    return [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=tolerance)
    return a == b
