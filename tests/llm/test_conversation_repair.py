"""All messages are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from cinelake.llm.conversation_repair import apply_edits, cheapest_edits, find_edits, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edits string, place int"
NAMES = {"s": "system", "u": "user", "a": "assistant"}


def _faults(messages):
    seen, out = set(), []
    for role, text in messages:
        if not text.strip(" \t\n\x0b\x0c\r"):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("" if text.strip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _repairs(messages, faults, inserted=3):
    """Every way to edit the messages, with up to three insertions: ``(cost, initials, messages left)``."""
    if inserted:
        for role in ("user", "assistant"):
            for cost, edits, left in _repairs(messages, faults, inserted - 1):
                yield cost + 5, "I" + edits, [(role, ""), *left]
    if not messages:
        yield 0, "", []
        return
    (role, text), fault = messages[0], faults[0]
    for cost, edits, left in _repairs(messages[1:], faults[1:], inserted):
        yield cost + 2, "D" + edits, left
        if fault in ("", "truncated"):
            extra = 5 * (fault == "truncated")
            yield cost + extra, "K" + edits, [(role, text), *left]
            for other in ("user", "assistant"):
                yield cost + extra + 1, "R" + edits, [(other, text), *left]


def _cheapest(messages):
    valid = (r for r in _repairs(messages, _faults(messages)) if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in r[2])))
    return min(valid, key=lambda r: r[:2])


def _conversations():
    """Every order of up to three roles, with whole, cut and empty texts dealt out at random, and odd roles."""
    pick = random.Random(5)
    for n in range(1, 4):
        for roles in product(["system", "user", "assistant", "tool", ""], repeat=n):
            yield [(role, pick.choice(["Fine.", "Fine.", "Why?", "cut of", " \n"])) for role in roles]
    for _ in range(40):
        yield [(NAMES[pick.choice("suaua")], pick.choice(["Fine.", "Yes!", "No.", "cut of", ""])) for _ in range(4)]


def _frame(spark, conversations):
    rows = [(i, t, role, text, "clash", 1) for i, messages in enumerate(conversations) for t, (role, text) in enumerate(messages)]
    return spark.createDataFrame(rows, SCHEMA)


def _sha(messages):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in messages).encode()).hexdigest()


def test_repairs_match_every_possible_repair(spark):
    conversations = list(_conversations())
    got = {r.conv_id: r for r in repair_report(_frame(spark, conversations)).collect()}
    assert len(got) == len(conversations)
    for i, messages in enumerate(conversations):
        cost, edits, left = _cheapest(messages)
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, edits, _sha(left)), messages
        faults = _faults(messages)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(messages, messages[1:])]
        assert got[i].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_checkpoints_do_not_change_long_repairs():
    pick = random.Random(7)
    for n in (1, 2, 3, 8, 9, 10, 99, 100, 101, 2000):
        messages = bytes(pick.choice([0, 1, 2, 3, 2, 3, 6, 7, 8 + 2]) for _ in range(n))
        cost, edits = cheapest_edits(messages)
        state, paid, left = "", 0, iter(messages)
        for edit in edits:
            m = 0 if edit == "I" else next(left)
            paid += {"I": 5, "D": 2, "K": 0, "R": 1}[edit] + 5 * (edit in "KR" and m & 4 > 0)
            assert edit in "ID" or not m & 8
            if edit != "D":
                state += "?sua"[m & 3] if edit == "K" else ("a" if state.endswith("u") else "u")
        assert next(left, None) is None and paid == cost and re.fullmatch("(s?(ua)+)?", state)


def test_order_nulls_and_gaps(spark):
    rows = [
        (1, 9, "assistant", "Late."), (1, None, "user", "First."), (1, 5, "assistant", "Then."), (1, 6, None, None), (1, 7, "user", "Third."),
        (None, 1, "user", "Hm?"), (None, 2, "assistant", "Yes."), (3, None, "user", "a."), (3, None, "user", "a."),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in repair_report(turns).collect()}
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].cost) == (1, 1, "KKDKK", 2)
    assert (got[None].gaps, got[None].audit, got[None].cost) == (0, "KK", 0)
    assert got[None].repaired_sha256 == _sha([("user", "Hm?"), ("assistant", "Yes.")])
    assert (got[3].gaps, got[3].duplicate, got[3].audit, got[3].repaired_sha256) == (0, 1, "DD", _sha([]))
    assert repair_report(turns.limit(0)).count() == 0


def test_repaired_messages_of_a_long_conversation(spark):
    messages = [(NAMES["ua"[i % 2]], f"Message {i}.") for i in range(30_001)]
    turns = _frame(spark, [messages, [("user", "x" * 200_000 + "."), ("assistant", "Ok.")]])
    left = apply_edits(turns, find_edits(turns)).orderBy("conv_id", "place").collect()
    assert [(r.role, r.text) for r in left if r.conv_id == 0] == messages[:-1]
    assert [len(r.text) for r in left if r.conv_id == 1] == [200_001, 3]
