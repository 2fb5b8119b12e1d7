"""Rank rows within groups without sending a whole group to one task.

A window ``rank() OVER (PARTITION BY year ORDER BY budget)`` sorts every film
of a year in a single task, which at catalogue scale is billions of rows.
Ranks only depend on how many rows hold each value, so:

1. count rows per (group, value): an aggregate combined map-side;
2. rank the distinct values with a window: its size is the number of distinct
   values, not of rows;
3. join the ranks back on (group, value), NULL matching NULL; a hot value
   (many films with budget 0) is split by adaptive skew-join handling.

``rank`` is one plus the rows with a better value; ``dense_rank`` one plus the
distinct better values.  NULL values rank after (or before) all others and tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.joins import null_safe_join


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    descending: bool = False,
    nulls_first: bool = False,
    rank_as: str | None = "rank",
    dense_rank_as: str | None = None,
) -> DataFrame:
    """Add ``rank_as`` and/or ``dense_rank_as`` columns ranking ``value`` within ``group``."""
    if descending:
        order = F.desc_nulls_first(value) if nulls_first else F.desc_nulls_last(value)
    else:
        order = F.asc_nulls_first(value) if nulls_first else F.asc_nulls_last(value)
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group).orderBy(order)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(c) for c in group] + [F.col(value)]
    if rank_as:
        cols.append((F.coalesce(F.sum("_n").over(before), F.lit(0)) + 1).cast("int").alias(rank_as))
    if dense_rank_as:
        cols.append(F.row_number().over(ordered).cast("int").alias(dense_rank_as))
    ranks = counts.select(*cols)
    # The rank table's size is only known once computed; adaptive execution
    # measures it and turns the join into a broadcast when it is small.
    return null_safe_join(df, ranks, list(group) + [value])
