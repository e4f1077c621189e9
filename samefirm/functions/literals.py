"""Embed small Python collections as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def literal(value: list | dict, schema: str) -> Column:
    """Build a nested literal with the given schema, as a single plan node regardless of size."""
    return from_json(lit(json.dumps(value)), schema)
