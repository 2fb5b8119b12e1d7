"""Raw feed rows to silver rows.

Conforming is a single projection per feed (rename, type, drop) followed, for
upsert feeds, by removing repeated rows.  Upsert feeds are clustered on their
key first: the distinct and any later per-key step (conflict check, latest
state) then share that one shuffle instead of each adding their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.config import RunStamp
from cinelake.sources.feeds import DROP_COLUMN, UPSERT, Feed


def conform(raw: DataFrame, feed: Feed) -> DataFrame:
    """Silver business columns plus ``file_date``; upsert feeds keep one copy of each row."""
    if feed.mode == UPSERT and feed.distinct_delivered:
        delivered = raw
        delivered = delivered.repartition(*[F.col(k) for k in feed.raw_key]).dropDuplicates()
        return delivered.select(*feed.silver_columns(), F.col(DROP_COLUMN))
    df = raw.select(*feed.silver_columns(), F.col(DROP_COLUMN))
    if feed.mode == UPSERT:
        df = df.repartition(*[F.col(k) for k in feed.key]).dropDuplicates()
    return df


def stamp(df: DataFrame, run: RunStamp) -> DataFrame:
    """Add the audit columns: the run's start time and environment, before ``file_date``."""
    business = [c for c in df.columns if c not in ("ingestion_date", "environment", DROP_COLUMN)]
    return df.select(
        *business,
        F.lit(run.started_at).cast("timestamp").alias("ingestion_date"),
        F.lit(run.environment).alias("environment"),
        F.col(DROP_COLUMN),
    )


def key_conflicts(rows: DataFrame, feed: Feed) -> DataFrame:
    """Keys (with their drop) held by more than one distinct row.

    ``rows`` are conformed rows with repeats removed; a NULL key never
    conflicts.  The grouping reuses the clustering on the key made by
    :func:`conform`, so it adds no shuffle.
    """
    keys = [F.col(k) for k in feed.key]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & k.isNotNull()
    return (
        rows.where(not_null)
        .groupBy(*keys, F.col(DROP_COLUMN))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )
