"""Difference of two states of a table, repeats counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _comparable(df: DataFrame, column: str) -> Column:
    """Doubles to twelve digits, so that sums taken in another order are equal."""
    if df.schema[column].dataType.simpleString() != "double":
        return F.col(column)
    return F.format_string("%.11e", F.col(column) + F.lit(0.0)).alias(column)


def state_difference(before: DataFrame, after: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row ``rows_before, rows_after, rows_removed, rows_added``.

    Whole rows over ``columns`` are compared; NULL equals NULL.  A row that is
    there twice before and once after counts as removed once.  Equal rows are
    combined on each task, so one shuffle of different rows gives all four.
    """
    sides = [df.select(*[_comparable(df, c) for c in columns], F.lit(b).alias("_before"), F.lit(1 - b).alias("_after")) for df, b in ((before, 1), (after, 0))]
    each = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    more = lambda x, y: F.greatest(F.col(x) - F.col(y), F.lit(0))
    return each.agg(total("b", "rows_before"), total("a", "rows_after"), total(more("b", "a"), "rows_removed"), total(more("a", "b"), "rows_added"))
