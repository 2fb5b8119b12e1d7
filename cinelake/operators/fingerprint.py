"""Content fingerprints of table partitions.

A partition's fingerprint is its row count and the sum of a 64-bit hash of
each row (NULL positions included), so it ignores row order and is computed
with one map-side-combined aggregate.  Loads compare the fingerprint of what
they would write with what is stored and skip unchanged partitions, which is
what makes a re-run leave a table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]):
    parts = []
    for c in columns:
        parts += [F.col(c), F.isnull(F.col(c))]
    return F.xxhash64(*parts)


def partition_fingerprints(df: DataFrame, partition: str, columns: Sequence[str]) -> dict:
    """``{partition value: (rows, hash sum)}``; one small row per partition reaches the driver."""
    rows = (
        df.groupBy(partition)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash(columns).cast("decimal(38,0)")).alias("h"))
        .collect()
    )
    return {r[partition]: (r["n"], r["h"]) for r in rows}
