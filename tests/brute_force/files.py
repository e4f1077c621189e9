"""Character-by-character reference parser for TSV files with multiline quoted cells."""

from samefirm.columns import RECORD_COLUMNS
from samefirm.functions.cells import MISSING_MARKERS


def pop_record(lines):
    """Pop one record's lines off a stack and return its cells, or None if quoting is invalid."""
    cells, state, is_valid = [""], "start", True
    while lines:
        for char in lines.pop():
            if state == "quoted":
                state = "closed" if char == '"' else state
                cells[-1] += char * (char != '"')
            elif char == "\t":
                cells, state = [*cells, ""], "start"
            elif char == '"' and state in ("start", "closed"):
                cells[-1] += char * (state == "closed")
                state = "quoted"
            else:
                is_valid &= state != "closed"
                cells[-1], state = cells[-1] + char, "plain"
        if state != "quoted":
            return cells if is_valid else None
        cells[-1] += "\n"
    return None


def parse_numbered_lines(numbered_lines):
    """Parse ``{line_no: text}`` into one ``(line_no, n_lines, reason, *cells)`` per record."""
    header = pop_record([numbered_lines.get(1, "").removeprefix("\ufeff")]) or []
    line_numbers = sorted(numbered_lines.keys() - {1}, reverse=True)
    lines = [numbered_lines[line_no] for line_no in line_numbers]
    records = []
    while n_remaining := len(lines):
        is_blank, cells = not lines[-1].strip(" "), pop_record(lines)
        row = {
            key: cell
            for key, cell in zip(header, cells or [])
            if cell not in MISSING_MARKERS
        }
        errors = {
            "bad_header": any(header.count(name) != 1 for name in RECORD_COLUMNS),
            "bad_quoting": cells is None,
            "too_many_cells": len(cells or []) > len(header),
            "missing_id": not row.get("entity_id"),
        }
        reason = next(filter(errors.get, errors), None)
        values = [None if reason else row.get(name, "") for name in RECORD_COLUMNS]
        if not is_blank:
            records.append(
                (
                    line_numbers[n_remaining - 1],
                    n_remaining - len(lines),
                    reason,
                    *values,
                )
            )
    return records
