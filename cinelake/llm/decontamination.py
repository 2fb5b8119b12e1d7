"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed is a hash of some words of a window; its mask leaves out the others, so
a word that was replaced there does not matter.  Seeds of documents and of
benchmark items are joined, and around each hit the item is laid over the
document word by word to see how much of it is really there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import key_filter
from cinelake.llm.storage import Workspace, documents

#: A mask compares the words marked 1.  These are all ways to have three of four neighbouring words.  If 0.6 of at
#: least twelve words are at their places, three of some four neighbours are, so no replaced words hide an item.
MASKS = ("111", "1101", "1011")
#: Shorter items match only where all their words stand in a row.
LEAST_WORDS = 12
#: Items of fewer words than a seed compares occur in any prose; only a text that has no other words holds one.
SEED_WORDS = 3
#: Texts with fewer words than that; the pattern gives up at the next word, however long the text is.
FEW_WORDS = r"\A[^\p{L}\p{N}]*+[\p{L}\p{N}]++(?:[^\p{L}\p{N}]++[\p{L}\p{N}]++)?+[^\p{L}\p{N}]*+\z"
#: The least share of an item's words that must stand at their places.
LEAST_OVERLAP = 0.6
#: So many words of an item in a row are a leak, however long the item is.
LONG_STRETCH = 20


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words, in order; case and punctuation do not count."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]++"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """For each position the seeds ``m0, m1, ...`` that start there, one a mask; null where a mask reaches past the end."""

    def hashed(mask: str) -> Column:
        starts = F.when(F.size(words) >= len(mask), F.sequence(F.lit(0), F.size(words) - len(mask)))
        return F.transform(starts, lambda at: F.xxhash64(F.lit(mask), *[F.get(words, at + i) for i in _compared(mask)]))

    return F.arrays_zip(*[hashed(m).alias(f"m{i}") for i, m in enumerate(MASKS)])


def _compared(mask: str) -> list[int]:
    return [i for i, bit in enumerate(mask) if bit == "1"]


def _item_seeds(items: DataFrame) -> DataFrame:
    """``item_id, item_words, item_at, seed, places``: every seed of every item with the places that it compares."""
    by_place = items.select("item_id", F.size("words").alias("item_words"), F.posexplode(_seeds(F.col("words"))).alias("item_at", "seeds"))
    each = [F.struct(F.col(f"seeds.m{i}").alias("seed"), F.array(*[F.col("item_at") + k for k in _compared(m)]).alias("places")) for i, m in enumerate(MASKS)]
    return by_place.select("item_id", "item_words", "item_at", F.inline(F.array(*each))).where("seed IS NOT NULL")


def _whole_texts(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Texts of one or two words that are an item, in the columns of ``find_leaks``."""
    tiny = texts.where(F.col("text").rlike(FEW_WORDS)).select("doc_id", word_hashes(F.col("text")).alias("words")).distinct()
    n = F.size("words")
    return tiny.join(items, "words").select("doc_id", "item_id", n.alias("matched"), n.alias("item_words"), F.lit(1.0).alias("overlap"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """One row per document and benchmark item that it holds: ``doc_id, item_id, matched, item_words, overlap``.

    Words that were added or left out move the rest of an item; its parts count
    together if they are moved by less than half its length.  A document also
    holds an item if it has twenty words of it in a row, whatever the overlap.
    Items with fewer than twelve words must be there word for word, and those of
    one or two words must be the whole text.  Items without words, null texts
    and rows without an id match nothing.  Repeated rows count once, other
    columns are ignored, and empty tables give an empty result.
    """
    every_item = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where("item_id IS NOT NULL").distinct()
    items = every_item.where(F.size("words") >= SEED_WORDS)
    seeds = _item_seeds(items)
    texts = docs.where("doc_id IS NOT NULL")

    by_place = texts.select("doc_id", word_hashes(F.col("text")).alias("words")).select("doc_id", F.posexplode(_seeds(F.col("words"))).alias("at", "seeds"))
    rows = by_place.select("doc_id", "at", F.explode(F.array(*[f"seeds.m{i}" for i in range(len(MASKS))])).alias("seed"))
    known = key_filter.filter_words(seeds.select(key_filter.cell(F.col("seed")).alias("cell")))
    maybe = key_filter.probe(rows, known, key_filter.cell(F.col("seed")), "hit").where("hit").drop("hit")
    hits = maybe.join(seeds, "seed").withColumn("shift", F.col("at") - F.col("item_at"))
    touched = hits.groupBy("doc_id", "item_id", "item_words", "shift").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("touched"))
    # Two shifts that differ by less than half an item's length have one of their two stretches in common.
    half = F.floor(2 * F.col("shift") / F.col("item_words"))
    near = touched.withColumn("near", F.explode(F.array(half, half - 1))).groupBy("doc_id", "item_id", "item_words", "near")
    united = near.agg(F.array_distinct(F.flatten(F.collect_list("touched"))).alias("touched"), F.collect_set("shift").alias("shifts"))
    # Where 0.6 of the words match, seeds touch a fifth of them at least.
    laid = united.where(F.size("touched") >= F.least(F.col("item_words") / 5, F.lit(LONG_STRETCH)))
    laid = Workspace(docs.sparkSession, "leaks").store(laid, "laid")

    hit_ids = laid.select(key_filter.cell(F.xxhash64("doc_id")).alias("cell"))
    with_hits = key_filter.probe(texts.select("doc_id", "text"), key_filter.filter_words(hit_ids), key_filter.cell(F.xxhash64("doc_id")), "hit").where("hit")
    compared = (
        laid.join(items.select("item_id", F.col("words").alias("item")), "item_id")
        .join(with_hits.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id")
    )

    def marks(shift: Column) -> Column:
        """A 1 for each word of the item that is at its place or, in a longer item, touched by a seed, else a 0."""
        moved = F.col("item_words") >= LEAST_WORDS
        there = lambda i: (moved & F.array_contains("touched", i)) | F.get("words", i + shift).eqNullSafe(F.get("item", i))
        return F.array_join(F.transform(F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.when(there(i), "1").otherwise("0")), "")

    found = compared.select("doc_id", "item_id", "item_words", F.explode(F.transform("shifts", marks)).alias("marks"))
    matched, stretch = F.length(F.replace("marks", F.lit("0"), F.lit(""))), F.contains("marks", F.lit("1" * LONG_STRETCH))
    best = found.groupBy("doc_id", "item_id").agg(F.max(matched).alias("matched"), F.max("item_words").alias("item_words"), F.max(stretch).alias("stretch"))
    overlap = best.withColumn("overlap", F.col("matched") / F.col("item_words"))
    enough = F.when(F.col("item_words") < LEAST_WORDS, F.lit(1.0)).otherwise(F.lit(least_overlap))
    leaks = overlap.where((F.col("overlap") >= enough) | F.col("stretch")).drop("stretch")
    return leaks.unionByName(_whole_texts(texts, every_item.where(F.size("words").between(1, SEED_WORDS - 1))))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; documents without an id stay."""
    leaked = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"] == leaked["_leaked"], "left_anti")


def run_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
