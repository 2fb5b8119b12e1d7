"""Reading drops as delivered files.

A drop arrives as ``<root>/<file_date>/<feed path>``: a CSV file or folder of
CSV parts with a header, a JSON-lines file, or multi-line JSON documents.
Two ways to read it, both with the feed's declared schema:

- :func:`delivered_raw` reads the files directly (``DataFrameReader``);
- :func:`register_delivery_tables` declares each feed of a drop as an
  external catalog table over its files (``CREATE TABLE ... USING csv|json``),
  so the drop can be queried in place with SQL, and :func:`table_raw` reads
  through those tables.

Either gives a reader usable by the ingestion jobs in place of raw tables.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.feeds import DROP_COLUMN, FEEDS, Feed
from cinelake.sources.raw import read_delivery

RawReader = Callable[[Feed], DataFrame]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivered_raw(spark: SparkSession, root: str, drops: Sequence[str], options: dict | None = None) -> RawReader:
    """A raw reader over delivered files of the given drops."""
    return lambda feed: _union([read_delivery(spark, root, d, feed, options) for d in drops])


def delivery_table_name(database: str, feed: Feed, drop: str) -> str:
    return f"{database}.{feed.raw_table}_{re.sub(r'[^0-9]', '', drop)}"


def register_delivery_tables(spark: SparkSession, root: str, drop: str, database: str) -> dict[str, str]:
    """Declare each feed of a drop as an external table over its delivered files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {}
    for feed in FEEDS.values():
        name = delivery_table_name(database, feed, drop)
        schema = T.StructType([f for f in T.StructType.fromDDL(feed.raw_schema).fields if f.name != DROP_COLUMN])
        path = f"{root.rstrip('/')}/{drop}/{feed.delivery.path}"
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)  # files may have been delivered again
        else:
            spark.catalog.createTable(name, path=path, source=feed.delivery.format, schema=schema,
                                      **feed.delivery.options)
        names[feed.name] = name
    return names


def table_raw(spark: SparkSession, database: str, drops: Sequence[str]) -> RawReader:
    """A raw reader through the external tables of the given drops."""
    def read(feed: Feed) -> DataFrame:
        return _union([
            spark.table(delivery_table_name(database, feed, d)).withColumn(DROP_COLUMN, F.lit(d)) for d in drops
        ])
    return read
