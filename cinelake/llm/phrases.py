"""Phrases whose words stand together far more often than apart, found shard by shard.

A phrase seen ``LEAST`` times in the corpus is seen at least ``LEAST / SHARDS``
times in one of ``SHARDS`` shards.  So every shard is mined completely with that
lower support, the phrases frequent in any shard are united, and only those are
counted over the whole corpus, exactly and as text.  Longer phrases are mined
only where their pairs of words are frequent in some shard.

Tasks work with 64-bit hashes in numpy and combine equal ones before Spark
counts them.  Two phrases with one hash can only let more phrases through to
the exact count.  Which phrases a shard holds often is passed on as a bit filter
of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import key_filter
from cinelake.llm.storage import Workspace, documents

#: Phrases have 2 to this many words.
LONGEST = 4
#: A phrase must occur this often.
LEAST = 30
SHARDS = 5
#: A phrase goes when a longer one around it has this many hundredths of its occurrences.
COVERED = 80
#: Phrases reported for each language.
REPORTED = 2000
#: Cells of the filter of frequent phrases, as a power of two: 16 MB.
FILTER_BITS = 27
#: Words held by a task before it counts those of one language.
_WORDS_AT_ONCE = 1 << 19
_WORDS_KNOWN = 300_000
_PARTS = 64

# Bytes to lower case; tabs part words as spaces do; marks and line ends cut a text into pieces.
_CUT = b"\xff"  # stands in no UTF-8 text
_TABLE = bytes(
    _CUT[0] if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Word hashes; 0 stands for a cut."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _WORDS_KNOWN:
            self.clear()
        found = self[word] = 0 if word == _CUT else xxhash.xxh3_64_intdigest(word) or 1
        return found


def _extend(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each; 0 where a cut lies within."""
    longer = (phrases ^ (phrases >> np.uint64(31))) * _FACTOR + words
    longer ^= longer >> np.uint64(29)
    return np.where((phrases == 0) | (words == 0), np.uint64(0), longer | np.uint64(1))


def _by_length(words: np.ndarray, language: int, longest: int) -> Iterator[np.ndarray]:
    """For 1, 2, ... words: the hash of the phrase that starts at each word, or 0."""
    phrases = np.where(words == 0, words, (words ^ np.uint64(language)) | np.uint64(1))
    yield phrases
    for n in range(1, longest):
        phrases = _extend(phrases[:-1], words[n:]) if len(phrases) > 1 else phrases[:0]
        yield phrases


def _word_runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[str, list[bytes], np.ndarray, int]]:
    """Words of one language at a time, with their hashes, from rows ``lang, text, shard``; texts are never parted."""
    known = _Hashes()
    waiting: dict[tuple[str, int], list] = {}
    held = 0

    def take(key: tuple[str, int]) -> tuple:
        words = waiting.pop(key)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        return key[0], words, hashes, key[1]

    for batch in batches:
        for language, text, shard in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            key = (language, shard)
            found = text.encode().translate(_TABLE).replace(_CUT, b" \xff ").split()
            found.append(_CUT)
            waiting.setdefault(key, []).extend(found)
            held += len(found)
            if held >= size:
                largest = max(waiting, key=lambda k: len(waiting[k]))
                held -= len(waiting[largest])
                yield take(largest)
    for key in list(waiting):
        yield take(key)


def _language_hash(language: str) -> int:
    return xxhash.xxh3_64_intdigest(language.encode())


class _Filter:
    """A bit filter that Spark made, as one array of 64-bit words."""

    def __init__(self, words: np.ndarray):
        self._words = words

    def __call__(self, phrases: np.ndarray) -> np.ndarray:
        cells = phrases >> np.uint64(64 - FILTER_BITS)
        bits = self._words[(cells >> np.uint64(6)).astype(np.int64)]
        return ((bits >> (cells & np.uint64(63))) & np.uint64(1)).astype(bool) & (phrases != 0)


def _filter(found: DataFrame) -> np.ndarray:
    """The filter of a table of phrases; its size is fixed, so the driver may hold and broadcast it."""
    packed = key_filter.filter_words(found.select(key_filter.cell(F.col("phrase"), FILTER_BITS).alias("cell"))).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    words[packed["word"].to_numpy()] = packed["bits"].to_numpy()
    return words.view(np.uint64)


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``phrase, shard, n`` of one and two words."""
    for language, _, words, shard in _word_runs(batches, _WORDS_AT_ONCE):
        for phrases in _by_length(words, _language_hash(language), 2):
            yield _counts(phrases[phrases != 0], shard)


def _count_long(pairs) -> Callable:
    """``phrase, shard, n`` of three and more words, all of whose pairs are in a broadcast filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = _Filter(pairs.value)
        for language, _, words, shard in _word_runs(batches, _WORDS_AT_ONCE):
            _, two, *longer = _by_length(words, _language_hash(language), LONGEST)
            linked = frequent(two)
            for n, phrases in enumerate(longer, start=2):
                whole = np.logical_and.reduce([linked[i : i + len(phrases)] for i in range(n)]) if len(phrases) else phrases.astype(bool)
                yield _counts(phrases[whole & (phrases != 0)], shard)

    return count


def _counts(phrases: np.ndarray, shard: int) -> pa.RecordBatch:
    found, n = np.unique(phrases, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), shard, np.int32)), pa.array(n, pa.int64())], ["phrase", "shard", "n"])


def _texts(language: str, words: int, phrases: list[str], counts) -> pa.RecordBatch:
    columns = [pa.array([language] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array([words] * len(phrases), pa.int32()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])


def _count_candidates(candidates) -> Callable:
    """``lang, phrase, words, n`` as text, of phrases in a broadcast filter, and all words of a language as the phrase ''."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = _Filter(candidates.value)
        for language, texts, words, _ in _word_runs(batches, _WORDS_AT_ONCE):
            yield _texts(language, 0, [""], [int(np.count_nonzero(words))])
            for n, hashes in enumerate(_by_length(words, _language_hash(language), LONGEST), start=1):
                at = np.flatnonzero(wanted(hashes))
                _, first, group = np.unique(hashes[at], return_index=True, return_inverse=True)
                starts = at[first]
                # Equal hashes with other words would be a collision; such phrases are counted one by one.
                same = np.ones(len(at), dtype=bool)
                for i in range(n):
                    same &= words[at + i] == words[starts[group] + i]
                others = at[~same]
                phrases = [b" ".join(texts[s : s + n]).decode() for s in np.concatenate([starts, others]).tolist()]
                yield _texts(language, n, phrases, np.concatenate([np.bincount(group[same], minlength=len(starts)), np.ones(len(others), np.int64)]))

    return count


def frequent_phrases(docs: DataFrame, work: Workspace) -> DataFrame:
    """``lang, phrase, words, n`` of every phrase of up to ``LONGEST`` words with at least ``LEAST`` occurrences.

    The phrase ``''`` of no words has the number of all words of its language.
    """
    shard = F.pmod(F.spark_partition_id(), F.lit(SHARDS)).cast("int")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), shard.alias("shard"))
    support = -(-LEAST // SHARDS)
    share = docs.sparkSession.sparkContext.broadcast

    def mined(count: Callable) -> DataFrame:
        found = texts.mapInArrow(count, "phrase bigint, shard int, n bigint")
        return found.groupBy("phrase", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= support).select("phrase")

    short = work.store(mined(_count_short), "short")
    pairs = share(_filter(short))
    longer = work.store(mined(_count_long(pairs)), "longer")
    candidates = share(_filter(short.union(longer)))
    counted = texts.mapInArrow(_count_candidates(candidates), "lang string, phrase string, words int, n bigint")
    total = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return work.store(total.where((F.col("n") >= LEAST) | (F.col("words") == 0)), "frequent")


def _words(phrase: Column, start: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, n), " ")


def _scored(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, words, a, l, r, score`` of all phrases of two and more words, by their weakest cut."""
    phrases = frequent.where("words >= 2").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", _words(F.col("phrase"), 1, F.col("k"))).withColumn("right", _words(F.col("phrase"), F.col("k") + 1, F.col("words")))
    part = lambda side, n: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("cast((cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r) as bigint)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "words", "a").agg(weakest).select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _covered(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, around``: the most occurrences of a longer phrase around each phrase."""
    longer = frequent.where("words >= 3")
    inner = longer.withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    return inner.select("lang", _words(F.col("phrase"), F.col("at"), F.col("size")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def collocations(docs: DataFrame) -> DataFrame:
    """The firmest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are what spaces and tabs part, with A-Z in lower case; phrases do not
    cross punctuation marks or line ends.  ``a`` counts a phrase, overlaps
    included, and ``n`` all words of its language.  Cut in two, a phrase scores
    ``2000000 * a / (l + r)``, rounded down, with the counts ``l`` and ``r`` of
    its parts; the lowest-scoring cut counts, the earliest of equal ones.
    Phrases that mostly stand inside a longer one are left out.  At most 2,000
    phrases a language are reported, by score, count and text.

    A null language is ``und``; null and empty texts have no words; repeated
    rows count again; other columns are ignored; an empty table, or one without
    frequent phrases, gives an empty result.
    """
    frequent = frequent_phrases(docs, Workspace(docs.sparkSession, "phrases"))
    scored = _scored(frequent).join(_covered(frequent), ["lang", "phrase"], "left")
    firm = scored.where(F.col("around").isNull() | (100 * F.col("around") < COVERED * F.col("a")))
    # The best of each part of a language first, so that no task sorts all phrases of a large one.
    parts = firm.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(_PARTS)))
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    for group in (["lang", "part"], ["lang"]):
        parts = parts.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= REPORTED)
    totals = frequent.where("words = 0").select("lang", "n")
    return parts.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(documents(spark, folder))
