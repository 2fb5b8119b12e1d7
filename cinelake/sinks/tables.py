"""Writing tables.

Partition replacement uses Spark's dynamic partition overwrite: only the
partitions present in the output are replaced, in one job, and Spark writes
them to a staging folder first, so a job that fails before its commit leaves
the old partitions in place (no drop is left deleted by a failed write).

A table whose next contents are computed from itself (an upsert, a delete, a
history step) cannot be overwritten while the plan still reads it.  Such
results are first written to a fresh folder of the lake (shared storage) and
read back, which cuts the lineage: an iterative job then reads each step's
table instead of recomputing every earlier step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.operators.changes import delete_where, update_where


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str) -> None:
    """Replace the partitions ``df`` has rows for; other partitions stay as they are."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, column: str, values: Sequence[str]) -> None:
    """Replace the partitions of ``values`` by empty ones; ``df`` gives the columns.

    Dynamic overwrite leaves partitions alone that the new rows do not have,
    so a delivery that became empty needs this as well.
    """
    rows = df.sparkSession.createDataFrame([], df.drop(column).schema)
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/{column}={folder}")


def append_partitions(df: DataFrame, path: str, partition_by: Sequence[str] | str) -> None:
    """Append rows; a re-run appends them again."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df.write.mode("append").partitionBy(*cols).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] | str | None = None) -> None:
    """Replace the whole table, so partitions without rows disappear."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
        w = w.partitionBy(*cols)
    w.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (a folder of the lake) and read it back.

    The returned frame's plan is a scan of that table, so any later plan that
    uses it (even several times, or to overwrite the table ``df`` was computed
    from) never recomputes ``df``.  ``path`` should be a fresh folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table at ``path`` with a declared schema; an empty frame if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table not yet written has no folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def discard(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder; only for one that the calling job made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _within(partition: str, values: Sequence) -> Column:
    """Rows of the given partitions, NULL included; the scan reads no other partition."""
    named = F.col(partition).isin([v for v in values if v is not None])
    return named | F.col(partition).isNull() if None in values else named


def update_stored_rows(spark: SparkSession, path: str, schema: T.StructType | str, partition: str,
                       updates: Sequence[tuple[Column, Mapping[str, Column]]]) -> list:
    """``UPDATE`` a stored table in place: only partitions with a matching row are written again.

    ``updates`` are as in :func:`cinelake.operators.changes.update_where` and
    may not assign the partition column.  Returns the partitions written.  Each
    keeps its old files until its new ones are complete.
    """
    if any(partition in assigned for _, assigned in updates):
        raise ValueError(f"an update in place may not move rows between partitions of {partition}")
    table = read_table(spark, path, schema)
    touched = [r[0] for r in table.where(reduce(or_, [c for c, _ in updates])).select(partition).distinct().collect()]
    if touched:
        replace_partitions(update_where(table.where(_within(partition, touched)), updates), path, partition)
    return touched


def delete_stored_rows(spark: SparkSession, path: str, schema: T.StructType | str, partition: str, condition: Column) -> list[tuple]:
    """``DELETE`` from a stored table in place: only partitions that lose rows are written again.

    Returns ``(partition, rows removed, rows left)`` of those.  Remaining rows
    go straight to the partition's new files, so no copy of a deleted row is
    made anywhere.  A partition without remaining rows reads back empty.
    """
    table = read_table(spark, path, schema)
    lost = table.where(condition).groupBy(partition).count().collect()
    if not lost:
        return []
    touched = table.where(_within(partition, [r[0] for r in lost]))
    left = delete_where(touched, condition)
    remaining = {r[0]: r[1] for r in left.groupBy(partition).count().collect()}
    if remaining:
        replace_partitions(left.where(_within(partition, list(remaining))), path, partition)
    empty_partitions(table, path, partition, [r[0] for r in lost if r[0] not in remaining])
    return [(r[0], r[1], remaining.get(r[0], 0)) for r in lost]


def read_partition(spark: SparkSession, path: str, schema: T.StructType | str, column: str, value) -> DataFrame:
    """The rows of one partition, pruned at the scan."""
    return read_table(spark, path, schema).where(F.col(column) == F.lit(value))


def partition_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per partition value: the check run after every load."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "errorifexists",
               partition_by: Sequence[str] | str | None = None) -> None:
    """Store ``df`` as a catalog table: managed (the catalog owns the files) or,
    with ``path``, external (the catalog only points at them)."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)


def create_table_as_select(spark: SparkSession, name: str, query: str, path: str | None = None,
                           replace: bool = False) -> DataFrame:
    """``CREATE TABLE name USING parquet [LOCATION path] AS <query>``; ``replace`` drops an old table first."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {name} USING parquet{location} AS {query}")
    return spark.table(name)
