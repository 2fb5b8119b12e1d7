"""Repair of the turn structure of conversations with the cheapest edits.

A trainable conversation is an optional system message followed by one or more
pairs of user and assistant messages.  Damaged ones are brought into that form
by deleting, re-labelling and inserting messages.  Costs are found backward,
from the last message to the first, for each of four states; the edits are then
read off forward.  Only the cost vectors of every square-root-th message are
kept, and the block in between is computed again when the walk reaches it, so a
long conversation takes one byte a message besides.

Messages are sorted within the partition of their conversation and streamed
twice: first without their texts, to find the edits, then with the texts, to
apply them.  No task holds the texts of a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.storage import Workspace

DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5

# What the repaired messages so far end with, and what an added user or assistant message makes of that.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}

# A message as one byte: the state that its role leads to (START: no role of use), and its faults.
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_TRUNCATED, _UNUSABLE = 4, 8

Costs = tuple[int, int, int, int]
#: What is still to pay at the end: a pair must be complete.
_END: Costs = (0, 2 * INSERT, INSERT, 0)


def _kept_as(message: int, state: int) -> int | None:
    """The state after a message that keeps its role, or None where that role may not stand."""
    role = message & 3
    return role if role and role == (SYSTEM if role == SYSTEM and state == START else _NEXT[state]) else None


def _before(message: int, after: Costs) -> Costs:
    """The cheapest costs from before a message on, by state, given those from after it."""
    costs = []
    for state in range(4):
        best = DELETE + after[state]
        if not message & _UNUSABLE:
            extra = CUT_SHORT if message & _TRUNCATED else 0
            best = min(best, extra + REROLE + after[_NEXT[state]])
            kept = _kept_as(message, state)
            if kept is not None:
                best = min(best, extra + after[kept])
        costs.append(best)
    start, system, user, assistant = costs
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(start, INSERT + user), min(system, INSERT + user), user, assistant


def cheapest_edits(messages: bytes) -> tuple[int, str]:
    """The least cost and the edits' initials (Delete, Insert, Keep, Rerole), the first in ASCII order of equal cost."""
    step = isqrt(len(messages)) + 1
    checkpoints, costs = {}, _END
    for i in range(len(messages) - 1, -1, -1):
        if (i + 1) % step == 0 or i + 1 == len(messages):
            checkpoints[i + 1] = costs
        costs = _before(messages[i], costs)

    total, state, edits = costs[START], START, []
    for low in range(0, len(messages), step):
        high = min(low + step, len(messages))
        block = [checkpoints[high]]
        for i in range(high - 1, low - 1, -1):
            block.append(_before(messages[i], block[-1]))
        for i in range(low, high):
            here, after = block[high - i], block[high - i - 1]
            while DELETE + after[state] != here[state] == INSERT + here[_NEXT[state]]:
                edits.append("I")
                state = _NEXT[state]
            if DELETE + after[state] == here[state]:
                edits.append("D")
                continue
            extra = CUT_SHORT if messages[i] & _TRUNCATED else 0
            kept = _kept_as(messages[i], state)
            if kept is not None and extra + after[kept] == here[state]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = _NEXT[state]
    return total, "".join(edits) + "I" * (_END[state] // INSERT)


_FOUND = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


class _Reader:
    """Gathers the faults of one conversation, message by message in order."""

    def __init__(self) -> None:
        self.messages, self.seen = bytearray(), set()
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, role: str, blank: bool, ended: bool, digest: bytes) -> None:
        code = _INITIALS.get(role, START)
        if blank:
            self.blank += 1
            code |= _UNUSABLE
        elif digest in self.seen:
            self.duplicate += 1
            code |= _UNUSABLE
        elif not ended:
            self.truncated += 1
            code |= _TRUNCATED
        self.seen.add(digest)
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        self.messages.append(code)

    def found(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(bytes(self.messages))


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted messages."""
    reader = current = schema = None
    rows = []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        rows.clear()
        types = [schema.field(0).type, *[pa.int64()] * 6, pa.string()]
        names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for batch in batches:
        schema = batch.schema
        for conversation, *message in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if reader is None or conversation != current:
                if reader is not None:
                    rows.append((current, *reader.found()))
                reader, current = _Reader(), conversation
            reader.add(*message)
        if rows:
            yield flush()
    if reader is not None:
        rows.append((current, *reader.found()))
        yield flush()


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired messages from rows ``conv_id, edits, role, text``, where a conversation's edits come before its messages."""
    current, edits, state, place, out = None, iter(""), START, 0, []

    def emit(role: str, text: str) -> None:
        nonlocal place
        out.append((current, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal state
        state = _NEXT[state]
        emit(_ROLES[state], "")

    def finish() -> None:
        for _ in edits:  # only insertions are left after the last message
            insert()

    for batch in batches:
        for conversation, found, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if found is not None:
                finish()
                current, edits, state, place = conversation, iter(found), START, 0
                continue
            while (edit := next(edits)) == "I":
                insert()
            if edit == "K":
                state = _INITIALS[role[0]]
                emit(role, text)
            elif edit == "R":
                state = _NEXT[state]
                emit(_ROLES[state], text)
        if out:
            yield _messages(out, batch.schema.field(0).type)
            out = []
        of_type = batch.schema.field(0).type
    finish()
    if out:
        yield _messages(out, of_type)


def _messages(rows: list[tuple], of_type: pa.DataType) -> pa.RecordBatch:
    types = [of_type, pa.int64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["conv_id", "place", "role", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, from messages in order."""
    current, so_far = None, None
    for batch in batches:
        done = []
        for conversation, place, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if place == 0:
                if so_far is not None:
                    done.append((current, so_far.hexdigest()))
                current, so_far = conversation, hashlib.sha256()
            so_far.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        of_type = batch.schema.field(0).type
        if done:
            yield _digests(done, of_type)
    if so_far is not None:
        yield _digests([(current, so_far.hexdigest())], of_type)


def _digests(rows: list[tuple], of_type: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, of_type), pa.array(digests)], ["conv_id", "repaired_sha256"])


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def find_edits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has ``conv_id, turn, role, text``.  Messages follow one another by
    turn (null first), role and text; a null role or text counts as one space.
    Of each message the first fault counts: *blank*, *duplicate* (role and text
    came before) or *truncated* (the last character is no full stop, exclamation
    or question mark).  *gaps* are missing turn numbers, and *illegal* counts
    neighbours whose roles may not follow one another.  Blank and duplicate
    messages are always deleted.  Rows without ``conv_id`` are one conversation;
    other columns are ignored; an empty table gives an empty result.
    """
    text = F.btrim(_filled("text"), F.lit(" \t\n\x0b\x0c\r"))
    role = _filled("role")
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), _filled("text").alias("text"), F.substring(role, 1, 1).alias("initial"), (text == "").alias("blank"),
        F.substring(text, -1, 1).isin(".", "!", "?").alias("ended"), F.unhex(F.md5(F.concat(role, F.lit("\n"), _filled("text")))).alias("digest"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    slim = ordered.select("conv_id", "turn", "initial", "blank", "ended", "digest")
    return slim.mapInArrow(_find_edits, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {_FOUND}")


def apply_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired messages: ``conv_id, place, role, text``, each conversation's in order within one partition.

    ``found`` is the result of :func:`find_edits` for the same ``turns``.
    Inserted messages have an empty text.
    """
    none = F.lit(None).cast("string")
    edits = found.select("conv_id", F.col("audit").alias("edits"), F.lit(None).cast("bigint").alias("turn"), none.alias("role"), none.alias("text"))
    rows = turns.select("conv_id", none.alias("edits"), F.col("turn").cast("bigint"), _filled("role").alias("role"), _filled("text").alias("text"))
    both = edits.unionByName(rows).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", F.col("edits").isNull(), "turn", "role", "text").select("conv_id", "edits", "role", "text")
    return ordered.mapInArrow(_apply_edits, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`find_edits` with ``repaired_sha256``, a digest of the repaired messages as lines ``role:text``.

    A conversation of which nothing is left has the digest of the empty text.
    """
    found = Workspace(turns.sparkSession, "conversations").store(find_edits(turns), "edits")
    of_type = turns.schema["conv_id"].dataType.simpleString()
    digests = apply_edits(turns, found).mapInArrow(_digest, f"conv_id {of_type}, repaired_sha256 string")
    named = digests.withColumnRenamed("conv_id", "_id")
    joined = found.join(named, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
