"""Removal of lines that many documents share, such as menus, footers and notices.

Every line long enough to judge becomes two hashes, its document and its place.
These rows, not the texts, are partitioned by ranges of the hash and sorted
within each by document and place, so that one pass over a partition sees a
line's first occurrence and then its repeats.  What is returned is a compressed
bitmap per document: 64 lines to a word, and only words in which a line goes.

A line may stand in a third of all documents, and its rows can not be divided
between ranges.  Such lines are found in a bounded sample and decided by counts
that each task combines first; only their few decisions are sent round.  Which
way a line goes has no influence on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.storage import Workspace, documents, shuffle_width

#: Lines with shorter keys always stay.
SHORTEST = 20
#: A line goes when at least this many documents hold it.
DOCUMENTS = 3
#: White space that the key of a line does not have at its ends.
BLANKS = " \t\n\x0b\x0c\r"
#: A line with more than one in this many rows of a range counts as frequent.
_SHARE = 4
#: Sampled rows a range, enough to tell frequent lines from others.
_SAMPLED = 200
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

KEPT_LINES_SQL = r"""
WITH d AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
l AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM d),
k AS (SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
s AS (SELECT key, max(doc_id) AS keeper FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
m AS (SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM k LEFT JOIN s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""


def _text_id(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, place, h1, h2`` of every line that may go."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.where("doc_id IS NOT NULL").select("doc_id", _text_id(text).alias("text_id"), F.posexplode(F.split(text, "\n", -1)).alias("place", "line"))
    trimmed = split.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.length("line") >= SHORTEST)
    # Lower-casing is fast for texts of one byte a character; elsewhere only A-Z may change.
    plain = F.octet_length("line") == F.length("line")
    key = F.when(plain, F.lower("line")).otherwise(F.translate("line", _UPPER, _LOWER))
    keyed = trimmed.withColumn("key", key)
    return keyed.select("doc_id", "text_id", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _frequent(lines: DataFrame) -> DataFrame:
    """``h1, h2, keeper, documents`` of lines that would make a range uneven.

    A line counts as frequent with at least ``_SAMPLED / _SHARE`` of the about
    ``_SAMPLED`` rows sampled for each range, so there are at most about
    ``_SHARE`` of them a range, however large the table is.
    """
    ranges = shuffle_width(lines.sparkSession)
    part = min(1.0, _SAMPLED * ranges / max(1, lines.count()))
    seen = lines.select("h1", "h2").sample(part, seed=1).groupBy("h1", "h2").count().where(F.col("count") >= _SAMPLED // _SHARE)
    found = lines.join(F.broadcast(seen.select("h1", "h2")), ["h1", "h2"])
    return found.groupBy("h1", "h2").agg(F.max("doc_id").alias("keeper"), F.count_distinct("doc_id").alias("documents"))


def repeated_lines(docs: DataFrame, work: Workspace) -> DataFrame:
    """``doc_id, text_id, place`` of every line that another document keeps."""
    lines = work.store(_lines(docs), "lines")
    frequent = work.store(_frequent(lines), "frequent")
    decided = lines.join(F.broadcast(frequent), ["h1", "h2"])
    gone = decided.where((F.col("documents") >= DOCUMENTS) & (F.col("doc_id") != F.col("keeper")))

    others = lines.join(F.broadcast(frequent.select("h1", "h2")), ["h1", "h2"], "left_anti")
    line = Window.partitionBy("h1", "h2")
    in_order = line.orderBy(F.desc("doc_id"), "place")
    first = F.coalesce(F.lag("doc_id").over(in_order) != F.col("doc_id"), F.lit(True))
    streamed = others.repartitionByRange("h1", "h2").withColumn("nth", F.sum(first.cast("int")).over(in_order))
    repeats = streamed.withColumn("documents", F.max("nth").over(line)).where((F.col("documents") >= DOCUMENTS) & (F.col("nth") > 1))
    columns = ["doc_id", "text_id", "place"]
    return repeats.select(*columns).unionByName(gone.select(*columns))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, n_dropped, keep`` of every document that loses a line.

    ``keep`` lists ``(word, bits)`` by word: bit ``i`` of ``bits`` is 0 if line
    ``64 * word + i`` of the text goes.  All lines of other words stay.
    ``text_id`` tells rows apart that share an id.
    """
    gone = repeated_lines(docs, Workspace(docs.sparkSession, "lines"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place") % 64)
    row = ["doc_id", "text_id"]
    words = gone.groupBy(*row, F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("gone"))
    entry = F.struct("word", F.bitwise_not("gone").alias("bits"))
    return words.groupBy(*row).agg(F.sum(F.bit_count("gone")).alias("n_dropped"), F.sort_array(F.collect_list(entry)).alias("keep"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shared lines removed, and the columns ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z in
    lower case.  If at least three documents hold a key of 20 or more
    characters, only the document with the largest id keeps its lines with it,
    all of them.  A null or empty text is one empty line.  Rows without an id
    stay whole and do not count as documents; rows that share an id count as
    one document.  Other columns stay as they are; ``n_lines`` and
    ``n_dropped`` replace columns of the same names.
    """
    bitmaps = keep_bitmaps(docs)
    # Words without an entry are filled in here, on the far side of the join, so that each line costs one look-up.
    last = F.element_at("keep", -1)["word"]
    by_word = F.map_from_entries("keep")
    dense = F.transform(F.sequence(F.lit(0), last), lambda w: F.coalesce(F.element_at(by_word, w), F.lit(-1).cast("bigint")))
    masks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text_id"), F.col("n_dropped").alias("_gone"), dense.alias("_keep"))
    joined = docs.withColumn("_of", _text_id(F.col("text"))).join(masks, (F.col("doc_id") == F.col("_id")) & (F.col("_of") == F.col("_text_id")), "left")

    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(text, "\n", -1)
    bit = lambda place: F.getbit(F.get(F.col("_keep"), F.shiftright(place, 6)), place % 64)
    kept = F.array_join(F.filter(lines, lambda _, place: F.coalesce(bit(place), F.lit(1)) == 1), "\n")
    added = {
        "text": F.when(F.col("_id").isNull(), F.col("text")).otherwise(kept),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.coalesce("_gone", F.lit(0)).cast("bigint"),
    }
    return joined.withColumns(added).drop("_of", "_id", "_text_id", "_gone", "_keep")


def run_kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document, as a digest."""
    kept = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
