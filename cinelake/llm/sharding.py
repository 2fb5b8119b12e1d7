"""Shards of equal size from a k-d tree over document metadata.

The table is split in two at a weighted median along its widest metadata
dimension, and each part again, until every leaf has its share of the bytes.
All parts of a level are cut by the same jobs, and a cut is found from sums of
bytes per range of values, so no task and no driver ever holds the values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.ranks import number_rows
from cinelake.llm.storage import Workspace, documents

#: Bits of a position along a dimension: its value, then a hash of the id, which separates equal values.
VALUE_BITS, TIE_BITS = 31, 31
#: Bits that one pass over the table settles of a cut.
PASS_BITS = 12
#: Bytes a document takes besides its text.
OVERHEAD = 16


@dataclass(frozen=True)
class Part:
    """A node of the tree: its first leaf and its number of leaves."""

    first: int
    leaves: int


def leaves_for(total_bytes: int, target_bytes: int) -> int:
    """How many leaves bring each to at most about ``target_bytes``."""
    return max(1, math.ceil(total_bytes / target_bytes))


def text_position(text: Column) -> Column:
    """A number that orders texts by their first six bytes; null comes first."""
    head = F.rpad(F.hex(F.substring(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def _pick(values: dict[int, float], leaves: int, kind: str) -> Column:
    """The value that belongs to a row's part, from one constant array."""
    return F.array(*[F.lit(values.get(p)).cast(kind) for p in range(leaves)])[F.col("part")]


def _cuts(rows: DataFrame, goals: dict[int, float], slack: float, leaves: int) -> dict[int, int]:
    """For each part the position below which its goal of bytes lies, to within ``slack`` bytes.

    ``rows`` has ``part, position, size``.  Each pass sums bytes over ranges of
    positions and goes on inside the range that holds the goal.
    """
    low, left, shift = dict.fromkeys(goals, 0), dict(goals), VALUE_BITS + TIE_BITS
    open_parts = set(goals)
    while open_parts and shift > 0:
        prefix = _pick({p: low[p] >> shift for p in open_parts}, leaves, "bigint")
        inside = rows.where(F.shiftright("position", shift) == prefix)
        shift = max(0, shift - PASS_BITS)
        sums = inside.groupBy("part", F.shiftright("position", shift).alias("range")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("part").orderBy("range"))
        reached = sums.withColumn("upto", upto).where(F.col("upto") >= _pick({p: left[p] for p in open_parts}, leaves, "double"))
        found = reached.groupBy("part").agg(F.min(F.struct("range", "upto", "size")).alias("at")).collect()
        for row in found:
            part, at = row["part"], row["at"]
            low[part], left[part] = at["range"] << shift, left[part] - (at["upto"] - at["size"])
            if at["size"] <= slack or shift == 0:
                low[part] += (1 << shift) if 2 * left[part] >= at["size"] else 0
                open_parts.discard(part)
        open_parts &= {row["part"] for row in found}
    return low


def kd_shards(rows: DataFrame, dimensions: list[str], leaves: int, work: Workspace, slack: float = 0.002) -> DataFrame:
    """``rows`` with a column ``shard`` from 0 to ``leaves - 1``.

    ``rows`` is a stored table with ``doc_id``, ``tie`` (which tells rows with
    one id apart), ``size`` in bytes and numeric ``dimensions`` without nulls.
    Leaves differ from an equal share of the bytes by about ``slack`` of it at
    each level, or by one document where that is larger.
    """
    measures = [f(d).alias(f"{n}_{d}") for d in dimensions for n, f in (("min", F.min), ("max", F.max))]
    placed, parts, spread, level = rows.withColumn("part", F.lit(0)), [Part(0, leaves)], {}, 0
    tie = F.pmod(F.xxhash64("doc_id", "tie"), F.lit(2**TIE_BITS))
    while any(p.leaves > 1 for p in parts):
        stats = {r["part"]: r for r in placed.groupBy("part").agg(*measures, F.sum("size").alias("size")).collect()}
        wide = [p for p in parts if p.leaves > 1 and p.first in stats]
        if not wide:
            break
        spread = spread or {d: (stats[0][f"max_{d}"] - stats[0][f"min_{d}"]) or 1.0 for d in dimensions}
        axis, low, scale = {}, {}, {}
        for p in wide:
            r = stats[p.first]
            d = max(dimensions, key=lambda d: (r[f"max_{d}"] - r[f"min_{d}"]) / spread[d])
            axis[p.first], low[p.first] = dimensions.index(d), r[f"min_{d}"]
            scale[p.first] = (2**VALUE_BITS - 1) / (r[f"max_{d}"] - r[f"min_{d}"]) if r[f"max_{d}"] > r[f"min_{d}"] else 0.0
        value = F.array(*dimensions)[_pick(axis, leaves, "int")] - _pick(low, leaves, "double")
        along = F.floor(value * _pick(scale, leaves, "double")).cast("bigint")
        at = F.shiftleft(along, TIE_BITS) + tie
        aimed = work.store(placed.withColumn("position", at), f"aimed{level}")
        goals = {p.first: stats[p.first]["size"] * (p.leaves // 2) / p.leaves for p in wide}
        cuts = _cuts(aimed, goals, slack * sum(r["size"] for r in stats.values()) / leaves, leaves)
        upper = {p.first: p.first + p.leaves // 2 for p in wide}
        above = F.col("position") >= _pick(cuts, leaves, "bigint")
        placed = aimed.withColumn("part", F.when(above, _pick(upper, leaves, "int")).otherwise(F.col("part"))).drop("position")
        if level:
            work.discard(f"aimed{level - 1}")
        level += 1
        parts = [p for p in parts if p.leaves == 1] + [q for p in parts if p.leaves > 1 for q in (Part(p.first, p.leaves // 2), Part(p.first + p.leaves // 2, p.leaves - p.leaves // 2))]
    return placed.withColumnRenamed("part", "shard")


def shard_documents(docs: DataFrame, leaves: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The tree splits by language, source, size and id.  Give the number of
    shards, or the bytes each should reach.  Null texts have no bytes besides
    the fixed overhead, null metadata sorts first, repeated rows are placed one
    by one, and an empty table gives an empty result.  ``slot`` numbers the
    documents of a shard from 0 without gaps.
    """
    work = Workspace(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = F.octet_length(text).cast("bigint") + OVERHEAD
    rows = work.store(
        docs.select(
            "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"),
            text_position(F.col("lang")).alias("by_lang"), text_position(F.col("source")).alias("by_source"),
            F.log2(size).alias("by_size"), F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)).alias("by_id"),
            F.monotonically_increasing_id().alias("tie"),
        ),
        "rows",
    )
    if leaves is None:
        leaves = leaves_for(rows.agg(F.sum("size")).first()[0] or 0, target_bytes)
    placed = work.store(kd_shards(rows, ["by_lang", "by_source", "by_size", "by_id"], leaves, work).select("doc_id", "size", "text_crc32", "shard", "tie"), "placed")
    work.discard("rows")
    return number_rows(placed, "shard", ["doc_id", "tie"], F.col("tie"), "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def run_shards(spark: SparkSession, folder: str) -> DataFrame:
    return shard_documents(documents(spark, folder), leaves=40)
