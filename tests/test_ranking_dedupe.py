import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.operators.dedupe import latest_per_key
from cinelake.operators.dimensions import resolve_names
from cinelake.operators.ranking import rank_within


def brute_rank(rows, descending, nulls_first):
    out = {}
    for i, g, v in rows:
        same = [w for _, h, w in rows if h == g]
        if v is None:
            better = [w for w in same if w is not None] if not nulls_first else []
        else:
            nulls = [w for w in same if w is None]
            vals = [w for w in same if w is not None]
            better = [w for w in vals if (w > v if descending else w < v)] + (nulls if nulls_first else [])
        out[i] = (1 + len(better), 1 + len(set(better)))
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(0, 5))), min_size=1, max_size=30),
    st.booleans(),
    st.booleans(),
)
def test_rank_within_matches_counting_definition(spark, values, descending, nulls_first):
    rows = [(i, g, v) for i, (g, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, g int, v int")
    got = rank_within(df, ["g"], "v", descending=descending, nulls_first=nulls_first,
                      rank_as="r", dense_rank_as="d").collect()
    assert {r.id: (r.r, r.d) for r in got} == brute_rank(rows, descending, nulls_first)


def test_latest_per_key_takes_latest_drop_and_counts(spark):
    rows = [(1, "a", "2025-03-03"), (1, "b", "2025-03-10"), (2, "c", "2025-03-03"), (1, "z", "2025-03-10")]
    df = spark.createDataFrame(rows, "k int, v string, file_date string")
    got = {r.k: (r.v, r.file_date, r.n) for r in latest_per_key(df, ["k"], "file_date", count_as="n").collect()}
    assert got == {1: ("z", "2025-03-10", 3), 2: ("c", "2025-03-03", 1)}


def test_resolve_names_latest_drop_then_smallest_name(spark):
    rows = [
        (1, "Drama", "2025-03-03"), (1, "drama", "2025-03-10"), (1, "DRAMA", "2025-03-10"),
        (2, None, "2025-03-10"), (2, "War", "2025-03-03"), (3, "Late", "2025-03-17"), (None, "x", "2025-03-03"),
    ]
    df = spark.createDataFrame(rows, "id long, name string, file_date string")
    got = {r.id: (r.name, r.file_date) for r in resolve_names(df, "id", "name", as_of="2025-03-10").collect()}
    assert got == {1: ("DRAMA", "2025-03-10"), 2: (None, "2025-03-10")}
