"""Small documents made up for the tests, odd ones included."""

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, hash string, size bigint, part int"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghijklmnop") for _ in range(pick.randint(2, 7))) for _ in range(n)]


BASE = words(1, 60)
TEXTS = {
    1: " ".join(BASE), 2: "  ".join(BASE) + "\n", 3: " ".join(BASE[:57] + ["other"] + BASE[58:]), 4: None, 5: "", 6: " \t\n", 7: "one",
    8: "ONE", 9: " ".join(words(2, 30_000)), 10: "x" * 50_000, 11: "é𝒳 " * 40, 12: " ".join(words(3, 20)), 13: " ".join(words(4, 8) + words(3, 20) + words(5, 8)),
}


def frame(spark, texts=None):
    rows = [(i, t, None if i % 2 else "en", "s", "clash", 1, 2) for i, t in (TEXTS if texts is None else texts).items()]
    return spark.createDataFrame(rows, COLUMNS)
