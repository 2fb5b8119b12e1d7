"""Exact deduplication with a two-pass Bloom filter.

The first pass sets cells of a fixed-size filter for every text hash and finds
the cells that more than one row sets.  In the second pass only rows whose
cells are all such cells are shuffled and grouped by their full hash; every
other row has a text of its own and passes straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import key_filter
from cinelake.llm.storage import documents

#: The white space that two equal texts may differ in: space, tab, line feed, vertical tab, form feed, return.
BLANKS = "[\\x20\\x09-\\x0D]+"

EXACT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
           FROM documents),
k AS (SELECT *, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size
      FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n DESC, doc_id))
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM k
"""


def text_hash(text: Column) -> Column:
    """SHA-256 of a text without white space; null counts as the empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def _cells(of_hash: Column) -> list[Column]:
    """Two cells a row, from two parts of its hash."""
    parts = [F.conv(F.substring(of_hash, at, 12), 16, 10).cast("bigint") for at in (1, 13)]
    return [F.shiftright(part, 48 - key_filter.BITS) for part in parts]


def split_by_repeats(rows: DataFrame, of_hash: str) -> tuple[DataFrame, DataFrame]:
    """``(possible repeats, rows without a copy)``, by the column ``of_hash`` of hexadecimal digests."""
    cells = rows.select(F.explode(F.array(*_cells(F.col(of_hash)))).alias("cell"))
    repeated = cells.groupBy("cell").count().where("count > 1").select("cell")
    words = key_filter.filter_words(repeated)
    first, second = _cells(F.col(of_hash))
    probed = key_filter.probe(key_filter.probe(rows, words, first, "_seen1"), words, second, "_seen2")
    both = F.col("_seen1") & F.col("_seen2")
    return probed.where(both).drop("_seen1", "_seen2"), probed.where(~both).drop("_seen1", "_seen2")


def copy_groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts (white space aside) the longest original stays, then the
    smallest id.  Null texts count as empty and are all equal.  Rows that share
    an id and a text are all marked kept when that id is.  Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n"), text_hash(F.col("text")).alias("text_sha256"))
    repeats, alone = split_by_repeats(rows, "text_sha256")
    groups = repeats.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    grouped = repeats.join(groups, "text_sha256").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), "text_sha256",
    )
    return grouped.unionByName(
        alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one whole row of each group of equal texts, all its columns unchanged.

    The same row stays as in :func:`copy_groups`; of fully repeated rows one
    stays.  Copies are merged before the shuffle, so a text that a third of
    all rows share sends one row per task.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), text_hash(docs["text"]).alias("hash"))
    repeats, alone = split_by_repeats(rows, "hash")
    order = F.struct(F.length(F.coalesce("row.text", F.lit(""))).alias("n"), F.col("row.doc_id").isNull().alias("no_id"), (-F.col("row.doc_id")).alias("id"))
    best = repeats.groupBy("hash").agg(F.max_by("row", order).alias("row"))
    return best.select("row.*").unionByName(alone.select("row.*"))


def run_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return copy_groups(documents(spark, folder))
