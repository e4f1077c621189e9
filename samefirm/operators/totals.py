"""Per-country counts with a grand total."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from samefirm.columns import COUNTRY

ALL_COUNTRIES = ""


def sum_by_country(df: DataFrame, **metrics: str) -> DataFrame:
    """Sum each SQL expression per country and append a grand total row with an empty country.

    Unlike a rollup, this returns the grand total row, filled with zeros, even if ``df`` is empty.
    """
    sums = [expr(f"sum({sql}) AS {name}") for name, sql in metrics.items()]
    by_country = df.groupBy(COUNTRY).agg(*sums)
    grand_total = by_country.selectExpr(
        f"'{ALL_COUNTRIES}'", *(f"zeroifnull(sum({name}))" for name in metrics)
    )
    return by_country.union(grand_total)
