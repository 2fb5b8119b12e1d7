"""Resolve a dimension id to one name as of a drop.

Dimension feeds are full snapshots, so a key has a row in many drops and
names drift (renames, case slips, NULLs).  A key resolves to the names of its
latest drop up to the given one; when that drop holds several names, the
smallest non-NULL one in code-point order (Spark compares strings by their
UTF-8 bytes, which orders them by code point); NULL only when all are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.sources.feeds import DROP_COLUMN


def resolve_names(
    df: DataFrame,
    id_col: str,
    name_col: str,
    as_of: str | None = None,
    exact_drop: str | None = None,
) -> DataFrame:
    """One row per non-NULL id: ``id_col, name_col, file_date`` (the drop the name came from).

    ``as_of`` keeps drops up to and including it; ``exact_drop`` keeps that drop only.
    """
    rows = df.where(F.col(id_col).isNotNull())
    if as_of is not None:
        rows = rows.where(F.col(DROP_COLUMN) <= F.lit(as_of))
    if exact_drop is not None:
        rows = rows.where(F.col(DROP_COLUMN) == F.lit(exact_drop))
    per_drop = rows.groupBy(id_col, DROP_COLUMN).agg(F.min(name_col).alias(name_col))
    latest = per_drop.groupBy(id_col).agg(F.max(F.struct(DROP_COLUMN, name_col)).alias("_n"))
    return latest.select(
        F.col(id_col), F.col(f"_n.{name_col}").alias(name_col), F.col(f"_n.{DROP_COLUMN}").alias(DROP_COLUMN)
    )


def name_intervals(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Each id's resolved name per drop as validity intervals over drop dates.

    ``id_col, name_col, valid_from, valid_to``: the name resolved from the
    drop ``valid_from`` holds for every drop ``d`` with
    ``valid_from <= d < valid_to`` (``valid_to`` NULL: open).  Joining links
    on the id and that range resolves every drop at once, which a backfill
    over many drops needs; the window runs per id over at most one row per
    drop.
    """
    per_drop = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col, DROP_COLUMN)
        .agg(F.min(name_col).alias(name_col))
    )
    w = Window.partitionBy(id_col).orderBy(DROP_COLUMN)
    return per_drop.select(
        id_col, name_col, F.col(DROP_COLUMN).alias("valid_from"),
        F.lead(DROP_COLUMN).over(w).alias("valid_to"),
    )


def names_per_drop(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """One name per id and drop from that drop's own rows only."""
    return (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col, DROP_COLUMN)
        .agg(F.min(name_col).alias(name_col))
    )


def name_changes(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Each change of an id's resolved name from one delivering drop to the next.

    ``id_col, previous_drop, file_date, old_name, new_name``: a row wherever
    the name resolved from a drop (as in :func:`resolve_names`) differs from
    the one resolved from the previous drop that delivered the id; NULL
    equals NULL and text compares exactly.  The window runs per id over at
    most one row per drop.
    """
    per_drop = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(id_col, DROP_COLUMN)
        .agg(F.min(name_col).alias("new_name"))
    )
    w = Window.partitionBy(id_col).orderBy(DROP_COLUMN)
    paired = per_drop.select(
        id_col,
        F.lag(DROP_COLUMN).over(w).alias("previous_drop"),
        DROP_COLUMN,
        F.lag("new_name").over(w).alias("old_name"),
        "new_name",
    )
    return paired.where(F.col("previous_drop").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("new_name")))
