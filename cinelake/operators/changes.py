"""Row changes as DataFrame operators.

Each operator is a pure function from the table's current rows (and a source)
to its next rows; a sink then stores them.  Semantics follow SQL ``UPDATE``,
``DELETE`` and ``MERGE``:

- conditions see the original values of a row, even when several
  assignments apply in one step;
- a row whose condition is NULL is neither updated nor deleted;
- merge keys compare with ``=``, so a NULL key never matches (a NULL-key
  source row is inserted, a NULL-key target row is kept);
- a merge in which one target row matches several source rows is rejected
  before anything changes (counted distributedly, not collected).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AmbiguousMergeError(RuntimeError):
    """Several source rows match one target row."""


def update_where(df: DataFrame, updates: Sequence[tuple[Column, Mapping[str, Column]]]) -> DataFrame:
    """Apply ``(condition, {column: expression})`` updates in one step.

    All conditions and expressions see the original row; where several
    conditions hold, the first listed wins.
    """
    cols = []
    for name in df.columns:
        expr = None
        for cond, assign in updates:
            if name in assign:
                value = assign[name]
                expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        if expr is None:
            cols.append(F.col(name))
        else:
            cols.append(expr.otherwise(F.col(name)).cast(df.schema[name].dataType).alias(name))
    return df.select(*cols)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows for which ``cond`` is not true (NULL keeps the row)."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def _key_cond(t: str, s: str, key: Sequence[str]) -> Column:
    cond = None
    for k in key:
        term = F.col(f"{t}.{k}") == F.col(f"{s}.{k}")
        cond = term if cond is None else cond & term
    return cond


def check_unambiguous(target: DataFrame, source: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`AmbiguousMergeError` when a target key is matched by several source rows."""
    repeated = source.groupBy(*key).count().where(F.col("count") > 1).drop("count")
    clash = target.select(*key).join(repeated, list(key), "left_semi")
    if clash.limit(1).count() > 0:
        raise AmbiguousMergeError("several source rows match one target row")


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    when_matched: Mapping[str, Column] | None = None,
    when_not_matched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``MERGE INTO target USING source ON key = key``.

    ``when_matched`` maps target columns to expressions over ``t.*`` (target)
    and ``s.*`` (source); unassigned columns keep their value; ``None``
    leaves matched rows unchanged.  ``when_not_matched`` gives the inserted
    row's columns (unassigned ones are NULL); ``None`` inserts nothing.
    Presence flags, not NULL tests on keys, tell matched from unmatched rows,
    so a source NULL can overwrite a value.
    """
    check_unambiguous(target, source, key)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    j = t.join(s, _key_cond("t", "s", key), "full")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    cols = []
    for name in target.columns:
        dtype = target.schema[name].dataType
        keep = F.col(f"t.{name}")
        if when_matched is not None and name in when_matched:
            matched = when_matched[name]
        else:
            matched = keep
        inserted = (when_not_matched or {}).get(name, F.lit(None))
        value = F.when(in_t & in_s, matched).when(in_s, inserted).otherwise(keep)
        cols.append(value.cast(dtype).alias(name))
    rows = j
    if when_not_matched is None:
        rows = rows.where(in_t)
    return rows.select(*cols)


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace matched rows by the source's and insert the rest (target rows missing from the source stay)."""
    assign = {c: F.col(f"s.{c}") for c in target.columns}
    return merge(target, source.select(*target.columns), key, when_matched=assign, when_not_matched=assign)


def insert_missing(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add source rows whose key is absent from the target; present keys are untouched."""
    src = source.select(*target.columns)
    return target.unionByName(src.join(target.select(*key), list(key), "left_anti"))


def rows_with_keys(df: DataFrame, keys: Sequence | DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``keys``: a short caller list, or a DataFrame of keys for any size.

    Repeated or unknown keys add nothing; each matching row appears once.
    """
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(), key, "left_semi")
    return df.where(F.col(key).isin(sorted(set(k for k in keys if k is not None))))
