"""Check that normalization computes each cleaned field once, even if others derive from it."""

import pytest

from samefirm.functions.word_lists import LEGAL_SUFFIXES
from samefirm.operators.records import normalize_records


@pytest.mark.parametrize("in_pattern", ["pvtltd|", "blvd|", LEGAL_SUFFIXES[1][::-1]])
def test_word_list_pattern_appears_once_in_optimized_plan(spark, in_pattern):
    raw_columns = (
        f"string(id) AS {name}"
        for name in ("business_name", "business_address", "country")
    )
    normalized = normalize_records(spark.range(1).selectExpr(*raw_columns))
    assert (
        normalized._jdf.queryExecution().optimizedPlan().toString().count(in_pattern)
        == 1
    )
