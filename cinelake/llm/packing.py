"""Pack documents into training sequences by best-fit decreasing.

Pieces of one length are interchangeable, so the packing of any number of
documents follows from how many pieces have each length: at most as many
numbers as a sequence has tokens.  The plan is made from these counts, with a
segment tree over remaining capacities that finds the tightest open sequence in
logarithmic time.  Spark then numbers the pieces of each length and looks up
where each one goes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.ranks import number_rows
from cinelake.llm.storage import Workspace, documents
from cinelake.llm.tokens import encoder

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


class CapacityTree:
    """A segment tree over capacities 0..most: which have open sequences."""

    def __init__(self, most: int):
        self._size = 1 << most.bit_length()
        self._any = [False] * (2 * self._size)

    def set(self, capacity: int, is_open: bool) -> None:
        at = capacity + self._size
        self._any[at] = is_open
        while at > 1:
            at //= 2
            self._any[at] = self._any[2 * at] or self._any[2 * at + 1]

    def tightest(self, needed: int) -> int | None:
        """The smallest open capacity of at least ``needed``."""
        at = needed + self._size
        if self._any[at]:
            return needed
        while at > 1:
            if at % 2 == 0 and self._any[at + 1]:
                at += 1
                while at < self._size:
                    at = 2 * at if self._any[2 * at] else 2 * at + 1
                return at - self._size
            at //= 2
        return None


@dataclass(frozen=True)
class Placement:
    """Pieces ``first_rank ..`` of a length: ``per_sequence`` in each sequence from ``sequence`` on, from ``offset`` on."""

    length: int
    first_rank: int
    count: int
    sequence: int
    per_sequence: int
    offset: int


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Best-fit decreasing over ``{length: number of pieces}``.

    Open sequences with the same room are kept as runs of consecutive numbers,
    and a run is filled in one step, so the plan grows with the number of
    lengths and not with the number of pieces.
    """
    tree, runs, placed, opened = CapacityTree(capacity), {}, [], 0

    def add(room: int, first: int, number: int) -> None:
        if room and number:
            runs.setdefault(room, []).append((first, number))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first, number = capacity, opened, -(-left // (capacity // length))
                opened += number
            else:
                first, number = runs[room].pop()
                if not runs[room]:
                    tree.set(room, False)
            each = room // length
            full = min(number, left // each)
            if full:
                placed.append(Placement(length, rank, full * each, first, each, capacity - room))
                rank, left = rank + full * each, left - full * each
                add(room - each * length, first, full)
            if full < number and left:
                placed.append(Placement(length, rank, left, first + full, left, capacity - room))
                add(room - left * length, first + full, 1)
                full, left = full + 1, 0
            if full < number:
                add(room, first + full, number - full)
    return placed


def _pieces(tokenizer: str, capacity: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                start, upto = 0, total % capacity or capacity if total > capacity else total
                for piece in range(-(-total // capacity)):
                    out.append((doc_id, piece, start, upto - start, zlib.crc32(ids[4 * start : 4 * upto])))
                    start, upto = upto, upto + capacity
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _place(plan: list[Placement]):
    """Looks up the sequence and offset of each numbered piece."""
    plan = sorted(plan, key=lambda p: (p.length, p.first_rank))
    table = np.array([(p.length, p.first_rank, p.sequence, p.per_sequence, p.offset) for p in plan], dtype=np.int64).reshape(-1, 5)
    bounds = {length: np.searchsorted(table[:, 0], [length, length + 1]) for length in {p.length for p in plan}}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            at = np.zeros(len(length), dtype=np.int64)
            for n in np.unique(length):
                low, high = bounds[int(n)]
                mine = length == n
                at[mine] = low + np.searchsorted(table[low:high, 1], rank[mine], side="right") - 1
            nth = rank - table[at, 1]
            sequence, offset = table[at, 2] + nth // table[at, 3], table[at, 4] + nth % table[at, 3] * length
            kept = [batch.column(i) for i in range(batch.num_columns) if batch.schema.names[i] != "rank"]
            names = [n for n in batch.schema.names if n != "rank"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and ``end_id``; null counts as empty and is one
    end id.  Only documents longer than a sequence are cut, into full pieces
    after a first one that may be shorter.  Repeated rows are packed one by
    one, other columns are ignored, and an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "packing")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    cut = docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity, end_id), schema)
    pieces = work.store(cut.withColumn("tie", F.monotonically_increasing_id()), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranked = number_rows(pieces, "length", ["tie"], F.col("tie"), "rank").select("doc_id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(_place(plan_packing(counts, capacity)), f"{schema}, sequence_id bigint, offset bigint")


def tokenizer_file(name: str = TOKENIZER_FILE) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(documents(spark, folder), tokenizer_file())
