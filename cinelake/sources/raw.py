"""Readers for raw feeds.

Two forms of the same feeds are supported:

- a *raw table*: all drops of a feed in one columnar dataset with a
  ``file_date`` column (``<dir>/<raw_table>.parquet``); and
- a *delivery*: the files of one drop as sent, ``<root>/<file_date>/<path>``,
  as CSV with a header, JSON lines or multi-line JSON, single file or folder.

Every read passes the feed's declared schema, so nothing is inferred and a
drop filter on a raw table reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.feeds import DROP_COLUMN, FEEDS, Feed


def raw_table_path(source_dir: str, raw_table: str) -> str:
    return f"{source_dir.rstrip('/')}/{raw_table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, feed: Feed | str) -> DataFrame:
    """All drops of a feed's raw table, read with its declared schema."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return spark.read.schema(feed.raw_schema).parquet(raw_table_path(source_dir, feed.raw_table))


def read_raw_table(spark: SparkSession, source_dir: str, raw_table: str) -> DataFrame:
    """A raw table by its own name (``raw_movie`` ...)."""
    for feed in FEEDS.values():
        if feed.raw_table == raw_table:
            return read_raw(spark, source_dir, feed)
    raise KeyError(raw_table)


def only_drops(df: DataFrame, drops: str | Iterable[str] | None) -> DataFrame:
    """Keep the rows of one drop or of several; ``None`` keeps every drop."""
    if drops is None:
        return df
    if isinstance(drops, str):
        return df.where(F.col(DROP_COLUMN) == F.lit(drops))
    return df.where(F.col(DROP_COLUMN).isin(list(drops)))


def read_delivery(
    spark: SparkSession, root: str, file_date: str, feed: Feed | str, options: dict | None = None
) -> DataFrame:
    """One drop of a feed as delivered files, with ``file_date`` added.

    ``options`` override the declared reader options (header, multiLine ...),
    for deliveries whose layout differs from the declaration.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    schema = T.StructType([f for f in T.StructType.fromDDL(feed.raw_schema).fields if f.name != DROP_COLUMN])
    opts = {**feed.delivery.options, **(options or {})}
    path = f"{root.rstrip('/')}/{file_date}/{feed.delivery.path}"
    reader = spark.read.schema(schema).options(**opts)
    df = reader.format(feed.delivery.format).load(path)
    return df.withColumn(DROP_COLUMN, F.lit(file_date))


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV read with no schema and no header: every column a string ``_c0 ...``.

    Used to check that a location is reachable and see its raw lines.
    """
    return spark.read.csv(path)


def drops_present(df: DataFrame) -> DataFrame:
    """Distinct drop dates of a raw table."""
    return df.select(DROP_COLUMN).distinct()
