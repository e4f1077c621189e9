"""Comma-separated ID lists, the format used to store pairs in label, candidate and match files."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_list,
    lit,
    regexp_extract_all,
    sort_array,
)

from samefirm.functions.text import WHITE_SPACE

_ITEM_PATTERN = f"[^,{WHITE_SPACE}](?:[^,]*[^,{WHITE_SPACE}])?"


def split_ids(id_list: Column | str) -> Column:
    """Split an ID list, trimming whitespace and dropping empty items. Null input returns null."""
    return regexp_extract_all(id_list, lit(_ITEM_PATTERN), 0)


def collect_sorted_ids(ids: Column | str) -> Column:
    """Aggregate a group's non-null IDs into an array sorted by code point."""
    return sort_array(collect_list(ids))


def concat_sorted_ids(ids: Column | str) -> Column:
    """Aggregate a group's non-null IDs into a sorted, comma-separated string; empty if none."""
    return array_join(collect_sorted_ids(ids), ",")
