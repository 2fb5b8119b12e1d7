import hashlib
from collections import defaultdict

from data_paths import data_dir
from odd_rows import frame
from oracle import assert_same

from cinelake.llm import line_dedup

MENU, NOTE = "Home | About | Contact us | Search", "all rights reserved by the owners"
LONG = "\n".join([MENU if i % 7 == 0 else f"line number {i} of a long document" for i in range(5000)])


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def _brute_force(texts):
    """``{id: (text left, lines, lines dropped)}`` of texts with an id of their own."""
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 20:
                holders[_key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[_key(x)]) < 3 or max(holders[_key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


TEXTS = {
    1: f"{MENU}\nfirst text\n{MENU}", 2: f"  {MENU.upper()}\t\nsecond\n", 3: f"third\r\n{MENU}\n{NOTE}\n{MENU}", 4: None, 5: "", 6: "\n\n",
    7: NOTE, 8: f"{NOTE}\nshort line\nshort line", 9: "short line", 10: "short line\nÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", 11: "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉÉ", 12: "ééééééééééééééééééééé",
    13: LONG, 14: "x" * 100_000,
}


def _left(df):
    return {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in df.collect()}


def test_matches_sql(spark):
    for name in ("sf0.001", "sf0.01"):
        assert_same(line_dedup.run_kept_lines(spark, data_dir(name)), data_dir(name), line_dedup.KEPT_LINES_SQL)


def test_matches_brute_force_on_odd_texts(spark):
    docs = frame(spark, TEXTS)
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert _left(left) == _brute_force(TEXTS)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_of_every_document_stays_in_one(spark):
    texts = {i: f"{MENU}\ntext {i}" for i in range(3000)}
    assert _left(line_dedup.drop_repeated_lines(frame(spark, texts))) == _brute_force(texts)


def test_rows_without_id_and_rows_that_share_one(spark):
    rows = [(None, MENU), (1, MENU), (1, f"other\n{MENU}"), (2, MENU), (2, MENU)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_repeated_lines(docs).collect())
    assert left == sorted((i or 0, t) for i, t in rows)  # two documents hold the line
    left = line_dedup.drop_repeated_lines(docs.union(spark.createDataFrame([(3, MENU)], docs.schema)))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, MENU), (1, ""), (1, "other"), (2, ""), (2, ""), (3, MENU)]


def test_bitmaps_list_only_words_that_lose_a_line(spark):
    texts = {1: "\n".join(["x"] * 130 + [MENU]), 2: MENU, 3: MENU}
    rows = {r.doc_id: r for r in line_dedup.keep_bitmaps(frame(spark, texts)).collect()}
    assert {i: [(k.word, k.bits) for k in r.keep] for i, r in rows.items()} == {1: [(2, ~(1 << 2))], 2: [(0, ~1)]}


def test_digest_of_what_is_left(spark, tmp_path):
    frame(spark, TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in line_dedup.run_kept_lines(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, (t, _, _) in _brute_force(TEXTS).items()}
