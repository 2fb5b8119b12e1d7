"""Exact n-gram Jaccard self-join over blocks of tokens.

Each document is the set of its distinct five-word shingles (tokens).  Tokens
that exactly the same sets hold form a block, so a passage that many documents
share is one row a document, whatever its length, and the overlap of two sets
is the sum of the weights of the blocks they share.

Two sets that link share a token among the rarest of each (the prefix lemma of
set-similarity joins).  Only sets that meet there are compared: first every one
with a centre, which joins families of copies, then those of different groups
that the bounds below leave.  No bound loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import key_filter
from cinelake.llm.components import connected
from cinelake.llm.shingles import Shingler
from cinelake.llm.storage import Workspace, documents, shuffle_width

#: Documents link when 100 * overlap >= PERCENT * union.
PERCENT = 75
#: Tokens that two linked sets share among those in the matrix, as a part of a hundred of the smaller set.
SHARED = 10
#: Longs of 64 marks that stand for a set.
MARKS = 8
#: Texts whose shingles are made at once.
AT_ONCE = 32


def _least_overlap(size):
    """The overlap that a set of ``size`` tokens needs with any set that it links to."""
    return (PERCENT * size + 99) // 100


def _least_overlap_of(size: Column) -> Column:
    return F.floor((PERCENT * size + 99) / 100).cast("bigint")


def _prefix_size(size: int) -> int:
    return size - _least_overlap(size) + max(1, SHARED * size // 100)


def _shared_at_least(size: Column) -> Column:
    """How many tokens of its prefix a set must find in that of a set it links to, which has at least its least overlap."""
    return F.greatest(F.lit(1), F.floor(SHARED * _least_overlap_of(size) / 100)).cast("bigint")


def _set_id(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def _sets(whole: bool):
    """Rows ``doc_id, n_shingles, set_id, tokens``; tokens are the whole set, or the prefix, once a task for equal sets."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, seen = Shingler(), set()
        for batch in batches:
            for low in range(0, batch.num_rows, AT_ONCE):
                sets = shingler.sets(batch.column(1).slice(low, AT_ONCE))
                ids = [_set_id(s) for s in sets]
                shown = []
                for set_id, tokens in zip(ids, sets, strict=True):
                    new = set_id not in seen
                    seen.add(set_id)
                    shown.append(tokens if whole else tokens[: _prefix_size(len(tokens)) * new])
                offsets = np.cumsum([0, *map(len, shown)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(offsets, np.concatenate(shown).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, AT_ONCE), pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()), tokens],
                    ["doc_id", "n_shingles", "set_id", "tokens"],
                )

    return make


def _dealt(parts: int):
    """Rows ``part, tokens, holders`` from ``set_id, tokens``: the lower halves of the tokens of one part, each with its set.

    Packed like this, a token takes a third less room on its way than as a row.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            tokens = lists.flatten().to_numpy().view(np.uint64)
            part = ((tokens >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            offsets = pa.array(np.append(starts, len(order)), pa.int32())
            holders = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.ListArray.from_arrays(offsets, tokens[order].astype(np.uint32).view(np.int32)), pa.ListArray.from_arrays(offsets, holders)],
                ["part", "tokens", "holders"],
            )

    return deal


def _shared_in_part(part: pa.Table) -> pa.Table:
    """``set_id, n``: how many of each set's tokens in this part another set holds too."""
    tokens, holders = (np.concatenate([c.flatten().to_numpy() for c in part.column(name).chunks]) for name in ("tokens", "holders"))
    order = np.lexsort((holders, tokens))
    tokens, holders = tokens[order], holders[order]
    # Equal sets come from several tasks and count once.
    once = np.append(True, (tokens[1:] != tokens[:-1]) | (holders[1:] != holders[:-1]))
    tokens, holders = tokens[once], holders[once]
    again = tokens[1:] == tokens[:-1]
    sets, n = np.unique(holders[np.append(again, False) | np.append(False, again)], return_counts=True)
    return pa.table({"set_id": sets, "n": n.astype(np.int64)})


def _possible(held: DataFrame) -> DataFrame:
    """``held`` without blocks of a single set and without sets that share fewer tokens than a link needs.

    ``sets`` is how many sets hold the block, ``shared`` how many of a set's tokens others hold too.
    """
    sets = held.groupBy("block").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    held = held.drop("sets", "shared").join(sets, "block")
    shared = held.groupBy("set_id").agg(F.sum("weight").alias("shared"), F.first("size").alias("of"))
    return held.join(shared.where(F.col("shared") >= _least_overlap_of(F.col("of"))).drop("of"), "set_id")


def _blocks(sets: DataFrame, work: Workspace) -> DataFrame:
    """``set_id, size, block, weight, sets, shared`` from whole sets ``set_id, tokens``; a block's weight is its number of tokens."""
    # What the joins below ask of both sides is asked here, so that they read one shuffle.
    tokens = sets.select("set_id", F.explode("tokens").alias("token")).where("set_id IS NOT NULL AND token IS NOT NULL").repartition("token")
    holders = tokens.groupBy("token").agg(F.bit_xor(F.xxhash64("set_id")).alias("block"), F.count(F.lit(1)).alias("n")).where("n > 1")
    held = tokens.join(holders.select("token", "block"), "token").groupBy("set_id", "block").agg(F.count(F.lit(1)).alias("weight"))
    held = work.store(held.join(sets.select("set_id", F.size("tokens").cast("bigint").alias("size")), "set_id"), "held")
    blocks = work.store(_possible(work.store(_possible(held), "possible")), "blocks")
    work.discard("held", "possible")
    return blocks


def _rarest(blocks: DataFrame) -> DataFrame:
    """The blocks in which a set must meet any set that it links to; ``before`` is how many of its tokens are rarer."""
    upto = F.sum("weight").over(Window.partitionBy("set_id").orderBy("sets", "block").rowsBetween(Window.unboundedPreceding, 0))
    placed = blocks.withColumn("before", F.col("size") - F.col("shared") + upto - F.col("weight"))
    return placed.where(100 * F.col("before") <= (100 - PERCENT) * F.col("size")).drop("weight", "sets")


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs ``a, b`` with together ``sizes`` tokens those whose blocks overlap enough."""
    for batch in batches:
        left, weights, right = (batch.column(name) for name in ("left", "weights", "right"))
        n = [
            weights[i].values.to_numpy()[np.isin(left[i].values.to_numpy(), right[i].values.to_numpy())].sum()
            for i in range(batch.num_rows)
        ]
        keep = _enough(np.array(n, np.int64), batch.column(2).to_numpy())
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _compare(pairs: DataFrame, packed: DataFrame) -> DataFrame:
    """The links among ``pairs``, by their exact overlap."""
    left = packed.select(F.col("set_id").alias("a"), F.col("size").alias("a_size"), F.col("held.block").alias("left"), F.col("held.weight").alias("weights"))
    right = packed.select(F.col("set_id").alias("b"), F.col("size").alias("b_size"), F.col("held.block").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), "left", "weights", "right")
    return both.mapInArrow(_linked, "a bigint, b bigint")


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``set_id, marks`` of whole sets: every token turns one of the marks over.

    Two sets differ in at least as many tokens as marks.
    """
    for batch in batches:
        tokens = batch.column(1)
        rows = [np.packbits(np.bincount(tokens[i].values.to_numpy() & (64 * MARKS - 1), minlength=64 * MARKS) & 1).view(np.int64) for i in range(batch.num_rows)]
        marks = pa.FixedSizeListArray.from_arrays(np.concatenate([np.zeros(0, np.int64), *rows]), MARKS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["set_id", "marks"])


def _enough(overlap, sizes):
    """Whether two sets with together ``sizes`` tokens link at this overlap."""
    return (100 + PERCENT) * overlap >= PERCENT * sizes


def _with_centres(rare: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of each set and the centres of its blocks.

    A block's centre is the set with the fewest tokens of its own, as most
    copies are closer to their original than to one another.
    """
    order = F.struct((F.col("shared") / F.col("size")).alias("part"), "set_id")
    centres = rare.groupBy("block").agg(F.max(order)["set_id"].alias("b"))
    return rare.join(centres, "block").where("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()


def _between_groups(rare: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups that may link; ``a`` is not the larger one.

    The smaller set of a link meets the other within a shorter part of its
    rarest tokens.  What two sets share lies before and after the place where
    they meet, which bounds their overlap, as do the marks in which they differ.
    """
    names = ["set_id", "size", "group_id", "before", "marks"]
    a = rare.where((100 + PERCENT) * F.col("before") <= (100 - PERCENT) * F.col("size")).select("block", *[F.col(c).alias(f"a_{c}") for c in names])
    b = rare.select("block", *[F.col(c).alias(f"b_{c}") for c in names])
    least = lambda name: F.least(f"a_{name}", f"b_{name}")
    sizes = F.col("a_size") + F.col("b_size")
    by_place = least("before") + F.least(F.col("a_size") - F.col("a_before"), F.col("b_size") - F.col("b_before"))
    differ = sum((F.bit_count(F.col("a_marks")[i].bitwiseXOR(F.col("b_marks")[i])) for i in range(MARKS)), F.lit(0))
    may = (
        (a["block"] == b["block"]) & (F.col("a_group_id") != F.col("b_group_id"))
        & (F.struct("a_size", "a_set_id") < F.struct(F.col("b_size").alias("a_size"), F.col("b_set_id").alias("a_set_id")))
        & (100 * F.col("a_size") >= PERCENT * F.col("b_size")) & _enough(by_place, sizes) & _enough((sizes - differ) / 2, sizes)
    )
    return a.join(b, may).select(F.col("a_set_id").alias("a"), F.col("b_set_id").alias("b")).distinct()


def _links(sets: DataFrame, work: Workspace) -> DataFrame:
    """Links ``a, b`` that join all sets ``set_id, tokens`` which links connect."""
    blocks = _blocks(sets, work)
    packed = work.store(blocks.groupBy("set_id", "size").agg(F.collect_list(F.struct("block", "weight")).alias("held")), "packed")
    rare = work.store(_rarest(blocks), "rare")
    links = work.store(_compare(_with_centres(rare), packed), "to_centres")
    groups = connected(links, work, "families").select(F.col("a").alias("set_id"), F.col("b").alias("root"))
    marks = sets.mapInArrow(_marks, "set_id bigint, marks array<bigint>")
    rare = rare.join(groups, "set_id", "left").withColumn("group_id", F.coalesce("root", "set_id")).join(marks, "set_id")
    # Blocks that lie within one group have nothing left to compare.
    several = rare.groupBy("block").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low != high")
    rare = work.store(rare.join(several.select("block"), "block").drop("root", "shared"), "between")
    return links.union(_compare(_between_groups(rare), packed).select("a", "b"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when their shingle sets have a Jaccard similarity of at
    least 0.75; ``component_id`` is the smallest id that links reach.  Null
    texts and texts without words link with nothing, repeated rows each give a
    row, other columns are ignored, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "similar")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, set_id bigint, tokens array<bigint>"
    texts = docs.select("doc_id", "text")
    sets = work.store(texts.mapInArrow(_sets(whole=False), schema), "sets")

    # Sets that share enough of their prefix with others.
    dealt = sets.select("set_id", "tokens").mapInArrow(_dealt(4 * shuffle_width(docs.sparkSession)), "part int, tokens array<int>, holders array<bigint>")
    shared = dealt.groupBy("part").applyInArrow(_shared_in_part, "set_id bigint, n bigint").groupBy("set_id").agg(F.sum("n").alias("n"))
    ids = work.store(sets.drop("tokens"), "ids")
    near = ids.join(shared, "set_id").where(F.col("n") >= _shared_at_least(F.col("n_shingles")))

    # Whole sets of the documents that may have a link, from one document each.
    some = work.store(near.groupBy("set_id").agg(F.min("doc_id").alias("of")), "some")
    work.discard("sets")
    words = key_filter.filter_words(some.select(key_filter.cell(F.xxhash64("of")).alias("cell")))
    rows = key_filter.probe(texts, words, key_filter.cell(F.xxhash64("doc_id")), "_hit").where("_hit").drop("_hit")
    full = rows.mapInArrow(_sets(whole=True), schema).select("set_id", "tokens").join(some.select("set_id"), "set_id", "left_semi")
    full = work.store(full.dropDuplicates(["set_id"]), "full")
    links = work.store(_links(full, work), "links")
    work.discard("full", "blocks", "packed", "rare", "between")
    groups = connected(links, work, "groups")

    members = ids.join(groups.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
    members = members.withColumn("root", F.coalesce("root", "set_id"))
    smallest = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    named = members.join(smallest, "root", "left")
    return named.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of similar documents; all columns stay as they are.

    Documents without an id or without words stay.
    """
    gone = similar_documents(docs).where("component_id != doc_id").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def run_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_documents(documents(spark, folder))
