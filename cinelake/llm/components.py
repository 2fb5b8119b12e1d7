"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import Workspace


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest of them: the larger ones, or (``small``) the others and the node."""
    both = edges if small else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    hung = both.join(least, "a")
    if small:
        moved = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.select("a", F.col("root").alias("b")))
    else:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.where("a != b").distinct()


def connected(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``a, b``: every node that has an edge, except the smallest of its component, with that smallest node.

    ``edges`` has integer columns ``a, b``.  Large-star and small-star steps
    alternate until nothing changes; each step is written, so none is repeated.
    """
    shape = lambda df: tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    now, turn = work.store(pairs, f"{name}0"), 0
    before, after = None, shape(now)
    while before != after:
        turn, before = turn + 1, after
        step = work.store(_star(now, small=False), f"{name}{turn}large")
        now = work.store(_star(step, small=True), f"{name}{turn}")
        work.discard(f"{name}{turn - 1}", f"{name}{turn}large")
        after = shape(now)
    return now
