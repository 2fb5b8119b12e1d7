"""Row history of a keyed table (type-2 validity intervals).

A history table holds the business columns plus ``from_version``,
``to_version``, ``from_ts``, ``to_ts``, ``opened_by`` and ``closed_by``.
Intervals are half-open; a NULL ``to_version`` marks the current row.  The
caller supplies each version's number, timestamp and operation label.

:func:`commit` applies a table's next state as a new version: one full outer
join of the current rows with the new state on the key closes changed and
removed rows, opens changed and new ones, and leaves equal rows alone, so
re-applying a version changes nothing.  Every read (:func:`as_of_version`,
:func:`as_of_timestamp`) is a filter on the validity columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALIDITY = ["from_version", "to_version", "from_ts", "to_ts"]
AUDIT = ["opened_by", "closed_by"]


class RetentionError(ValueError):
    """An as-of read asked for a point older than the retained history."""


def moment(ts: datetime) -> Column:
    """A timestamp with the wall-clock time ``ts`` in the session's time zone, whatever the client's is."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp")


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in VALIDITY + AUDIT]


def seed(state: DataFrame, ts: datetime, version: int = 0, operation: str = "CONVERT") -> DataFrame:
    """Start a history: every row of ``state`` opens at ``version``."""
    return state.select(
        *state.columns,
        F.lit(version).cast("int").alias("from_version"),
        F.lit(None).cast("int").alias("to_version"),
        moment(ts).alias("from_ts"),
        F.lit(None).cast("timestamp").alias("to_ts"),
        F.lit(operation).alias("opened_by"),
        F.lit(None).cast("string").alias("closed_by"),
    )


def empty_history(state: DataFrame) -> DataFrame:
    return seed(state.limit(0), datetime(1970, 1, 1))


def _same(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}"))
    return cond


def commit(
    history: DataFrame, state: DataFrame, key: Sequence[str], version: int, ts: datetime,
    operation: str = "MERGE",
) -> DataFrame:
    """The history after ``state`` becomes the table's contents at ``version``.

    ``state`` must hold one row per key.  Rows closed earlier pass through
    untouched; only current rows meet the new state in the join.
    """
    cols = business_columns(history)
    closed_before = history.where(F.col("to_version").isNotNull())
    current = history.where(F.col("to_version").isNull())
    c = current.withColumn("_c", F.lit(True)).alias("c")
    s = state.select(*cols).withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in key:
        term = F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = term if cond is None else cond & term
    j = c.join(s, cond, "full")
    in_c = F.col("c._c").isNotNull()
    in_s = F.col("s._s").isNotNull()
    same = in_c & in_s & _same(cols)
    v = F.lit(version).cast("int")
    t = moment(ts)
    op = F.lit(operation)
    kept_or_closed = F.struct(
        *[F.col(f"c.{x}").alias(x) for x in cols],
        F.col("c.from_version").alias("from_version"),
        F.when(same, F.lit(None).cast("int")).otherwise(v).alias("to_version"),
        F.col("c.from_ts").alias("from_ts"),
        F.when(same, F.lit(None).cast("timestamp")).otherwise(t).alias("to_ts"),
        F.col("c.opened_by").alias("opened_by"),
        F.when(same, F.lit(None).cast("string")).otherwise(op).alias("closed_by"),
    )
    opened = F.struct(
        *[F.col(f"s.{x}").alias(x) for x in cols],
        v.alias("from_version"), F.lit(None).cast("int").alias("to_version"),
        t.alias("from_ts"), F.lit(None).cast("timestamp").alias("to_ts"),
        op.alias("opened_by"), F.lit(None).cast("string").alias("closed_by"),
    )
    out = j.select(
        F.explode(
            F.array_compact(F.array(F.when(in_c, kept_or_closed), F.when(in_s & ~same, opened)))
        ).alias("r")
    ).select("r.*")
    return closed_before.unionByName(out)


def as_of_version(history: DataFrame, version: int, horizon: int | None = None) -> DataFrame:
    """The table's rows at ``version``; versions older than ``horizon`` are rejected."""
    if horizon is not None and version < horizon:
        raise RetentionError(f"version {version} is older than the retained history (from {horizon})")
    live = (F.col("from_version") <= F.lit(version)) & (
        F.col("to_version").isNull() | (F.lit(version) < F.col("to_version"))
    )
    return history.where(live).select(*business_columns(history))


def as_of_timestamp(history: DataFrame, ts: datetime, horizon: datetime | None = None) -> DataFrame:
    """The table's rows at instant ``ts`` (a version starting exactly at ``ts`` counts)."""
    if horizon is not None and ts < horizon:
        raise RetentionError(f"{ts} is older than the retained history (from {horizon})")
    t = moment(ts)
    live = (F.col("from_ts") <= t) & (F.col("to_ts").isNull() | (t < F.col("to_ts")))
    return history.where(live).select(*business_columns(history))


def summary(history: DataFrame) -> DataFrame:
    """One row per version at which rows open or close: time, operation, rows opened and closed."""
    opens = history.select(
        F.col("from_version").alias("version"), F.col("from_ts").alias("ts"),
        F.col("opened_by").alias("operation"), F.lit(1).alias("o"), F.lit(0).alias("c"),
    )
    closes = history.where(F.col("to_version").isNotNull()).select(
        F.col("to_version").alias("version"), F.col("to_ts").alias("ts"),
        F.col("closed_by").alias("operation"), F.lit(0).alias("o"), F.lit(1).alias("c"),
    )
    return (
        opens.unionByName(closes)
        .groupBy("version")
        .agg(
            F.min("ts").alias("ts"), F.min("operation").alias("operation"),
            F.sum("o").cast("bigint").alias("rows_opened"), F.sum("c").cast("bigint").alias("rows_closed"),
        )
    )


def rewind(history: DataFrame, version: int) -> DataFrame:
    """The history as it was right after ``version``: later rows go, rows closed later are open again."""
    closed = F.col("to_version") <= F.lit(version)
    reopened = {c: F.when(closed, F.col(c)) for c in ("to_version", "to_ts", "closed_by")}
    return history.where(F.col("from_version") <= F.lit(version)).withColumns(reopened)


def expire(history: DataFrame, cutoff: datetime) -> DataFrame:
    """Drop rows superseded at or before ``cutoff``; current rows always stay."""
    return history.where(F.col("to_ts").isNull() | (F.col("to_ts") > moment(cutoff)))
