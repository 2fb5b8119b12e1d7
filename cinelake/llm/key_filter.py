"""A bit filter of fixed size over the keys of a table.

The filter says "maybe" or "no".  It is a table of 64-bit words of which only
those with a set bit exist, so with ``2**bits`` cells it never has more than
``2**bits / 64`` rows, whatever the number of keys; that bound is why it may be
broadcast.  More keys than it has room for only let more rows through, and
whatever follows checks those exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


def cell(key: Column, bits: int = BITS) -> Column:
    """The cell of a 64-bit hash: its top bits."""
    return F.shiftrightunsigned(key, 64 - bits)


def _bit(of_cell: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), of_cell.bitwiseAND(F.lit(63)).cast("int"))


def filter_words(cells: DataFrame, column: str = "cell") -> DataFrame:
    """Pack a column of cells into rows ``(word, bits)``."""
    c = F.col(column)
    return cells.groupBy(F.shiftright(c, 6).alias("word")).agg(F.bit_or(_bit(c)).alias("bits"))


def probe(rows: DataFrame, words: DataFrame, of_cell: Column, found: str) -> DataFrame:
    """``rows`` with a boolean column ``found``: whether the filter holds each row's cell."""
    key, bits = f"{found}_word", f"{found}_bits"
    table = F.broadcast(words.select(F.col("word").alias(key), F.col("bits").alias(bits)))
    joined = rows.withColumn(f"{found}_cell", of_cell).withColumn(f"{found}_at", F.shiftright(F.col(f"{found}_cell"), 6))
    joined = joined.join(table, F.col(f"{found}_at") == F.col(key), "left")
    hit = F.coalesce(F.col(bits).bitwiseAND(_bit(F.col(f"{found}_cell"))) != 0, F.lit(False))
    return joined.withColumn(found, hit).drop(key, bits, f"{found}_cell", f"{found}_at")
