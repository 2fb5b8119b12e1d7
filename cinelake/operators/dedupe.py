"""One row per key: the row of the latest drop.

``max(struct(order, ...))`` is an ordinary aggregate, so Spark combines it
map-side and the whole step is one shuffle on the key with no sort and no
per-key buffer: a key with many rows costs a running maximum, not a group held
in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    count_as: str | None = None,
) -> DataFrame:
    """For each key, the row with the largest ``order`` value.

    Ties on ``order`` are broken by the remaining columns (largest wins), so
    the result is deterministic.  ``count_as`` adds the number of rows per key.
    Columns keep their order.
    """
    others = [c for c in df.columns if c not in key and c != order]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")]
    if count_as:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count_as))
    out = df.groupBy(*[F.col(k) for k in key]).agg(*aggs)
    cols = [F.col(k) if k in key else F.col(f"_latest.{k}").alias(k) for k in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def one_row_per_drop(df: DataFrame, key: Sequence[str], drop: str = "file_date") -> DataFrame:
    """One row per key and drop (the largest, should a drop hold several)."""
    return latest_per_key(df, list(key) + [drop], order=drop)
