"""Gapless positions within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import shuffle_width


def number_rows(rows: DataFrame, group: str, order: list[str], spread: Column, out: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a column ``out``.

    A group may hold a third of all rows, so no task sorts a whole group: its
    rows are spread over buckets, numbered within each bucket, and moved by the
    number of rows in the buckets before.  ``rows`` is read twice and should be
    a stored table.  The order is that of the buckets, then ``order``.
    """
    buckets = shuffle_width(rows.sparkSession)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(spread), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    starts = sizes.select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order)
    numbered = dealt.withColumn("_place", F.row_number().over(within) - 1)
    return (
        numbered.join(starts, [group, "_bucket"])
        .withColumn(out, F.col("_before") + F.col("_place"))
        .drop("_bucket", "_before", "_place")
    )
