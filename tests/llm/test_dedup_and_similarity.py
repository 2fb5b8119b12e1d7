import re
from pathlib import Path

from data_paths import data_dir
from odd_rows import TEXTS, frame
from oracle import assert_same

from cinelake.llm import exact_dedup, similarity_join
from cinelake.llm.components import connected
from cinelake.llm.storage import Workspace


def test_exact_copies_match_sql(spark):
    folder = data_dir("sf0.001")
    assert_same(exact_dedup.run_copy_groups(spark, folder), folder, exact_dedup.EXACT_COPIES_SQL)


def test_exact_copies_of_odd_rows(spark):
    docs = frame(spark)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs).collect()}
    assert got[1] == got[2] == (2, 2)
    assert got[4] == got[5] == got[6] == (6, 3)
    assert got[9] == (9, 1)
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({k for k, _ in got.values()})
    assert exact_dedup.copy_groups(docs.limit(0)).count() == 0


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else ({tuple(found)} if found else set())


def _brute_force(texts):
    sets, root = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_similar_documents_match_brute_force(spark):
    stored = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = TEXTS | {r.doc_id + 1000: r.text for r in stored.collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(frame(spark, texts)).collect()}
    assert got == _brute_force(texts)


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (21, 20), (30, 30)], "a bigint, b bigint")
    got = {r.a: r.b for r in connected(edges, Workspace(spark, "chain"), "c").collect()}
    assert got == {**dict.fromkeys(range(1, 10), 0), 21: 20}


def test_families_of_copies_do_not_meet_pair_by_pair(spark, monkeypatch):
    """Made-up families: many edited copies of one text, and many texts that share a passage only."""
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    edited = {i: words("base", 150)[: 150 - i % 40] + words(f"own{i}_", i % 40) for i in range(120)}
    passage = {1000 + i: words("shared", 80) + words(f"rest{i}_", 40) for i in range(120)}
    texts = {i: " ".join(t) for i, t in (edited | passage).items()}
    compared = []
    between = similarity_join._between_groups
    monkeypatch.setattr(similarity_join, "_between_groups", lambda rare: compared.append(between(rare).count()) or between(rare))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(frame(spark, texts)).collect()}
    assert got == _brute_force(texts)
    assert compared[0] < len(texts)


def test_tables_of_tokens_do_not_outlive_their_step(spark, monkeypatch):
    runs = []
    monkeypatch.setattr(similarity_join, "Workspace", lambda *args: runs.append(Workspace(*args)) or runs[-1])
    assert similarity_join.similar_documents(frame(spark)).count() == len(TEXTS)
    left = {path.name for path in Path(runs[0].root).iterdir()}
    assert "ids" in left and not left & {"sets", "full", "held", "possible", "blocks", "packed"}
