import re
from collections import Counter

from data_paths import data_dir
from odd_rows import TEXTS, frame

from cinelake.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def _brute_force(rows):
    """``(lang, rank, phrase, a, l, r, n, score)`` from ``(lang, text)`` rows, by counting everything."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            count.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        found = []
        often = {p: a for p, a in count.items() if a >= 30}
        around = Counter()
        for p, a in often.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        for p, a in often.items():
            if len(p) >= 2 and 100 * around[p] < 80 * a:
                cuts = [(2000000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:2000], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def _check(docs):
    got = phrases.collocations(docs)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = _brute_force([(r.lang, r.text) for r in docs.select("lang", "text").collect()])
    assert sorted(tuple(r) for r in got.collect()) == want
    return want


def test_stored_documents_match_brute_force(spark):
    for name in ("sf0.001", "odd"):
        assert len(_check(spark.read.parquet(f"{data_dir(name)}/documents.parquet"))) > 20


def test_odd_texts_match_brute_force(spark):
    texts = [
        ("en", "New York City is not new york, CITY. New\tYork  City! "), (None, "ab ab ab ab ab ab"), ("", "É é É é"), ("en", None), ("en", ""),
        ("en", "x" * 30_000 + " New York"), ("fr", "un. deux un\ndeux un\x0bdeux \x1fun deux"),
    ]
    rows = [(1, text, lang, "clash", 1) for lang, text in texts * 17]
    want = _check(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert {r[0] for r in want} == {"en", "und", "", "fr"}


def test_a_phrase_spread_thin_is_found(spark):
    rows = [(i, f"word{i} red herring other{i}", "en", "", 0) for i in range(30)]
    assert [r[2] for r in _check(spark.createDataFrame(rows, SCHEMA).repartition(30))] == ["red herring"]
    assert _check(spark.createDataFrame(rows[1:], SCHEMA)) == []


def test_texts_without_frequent_phrases(spark):
    assert phrases.collocations(frame(spark, {i: t for i, t in TEXTS.items() if i != 11})).count() == 0
    assert phrases.collocations(frame(spark).limit(0)).count() == 0


def test_phrases_that_share_a_hash_are_told_apart(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(phrases, "_extend", lambda p, w: np.where((p == 0) | (w == 0), np.uint64(0), np.uint64(7)))
    everything = type("Shared", (), {"value": np.full(1 << (phrases.FILTER_BITS - 6), -1, np.int64).view(np.uint64)})
    rows = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array(["a b a b c"]), pa.array([0])], ["lang", "text", "shard"])
    found = Counter()
    for batch in phrases._count_candidates(everything)(iter([rows])):
        for r in batch.to_pylist():
            found[r["phrase"]] += r["n"]
    assert (found["a b"], found["b a"], found["b c"], found[""]) == (2, 1, 1, 5)
