import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.operators import changes as ops

SCHEMA = "id long, year int, minutes int, title string"


def test_update_sees_original_values_first_condition_wins(spark):
    df = spark.createDataFrame([(1, 2012, 90, "a"), (2, 2013, 80, "b"), (3, None, 70, "c")], SCHEMA)
    out = ops.update_where(df, [
        (F.col("year") == 2012, {"minutes": F.lit(60), "year": F.lit(2013)}),
        (F.col("year") == 2013, {"minutes": F.lit(100)}),
    ])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2013, 60, "a"), (2, 2013, 100, "b"), (3, None, 70, "c")]


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = spark.createDataFrame([(1, 2014, 1, "a"), (2, None, 1, "b"), (3, 2016, 1, "c")], SCHEMA)
    out = ops.delete_where(df, F.col("year").isin(2014, 2015))
    assert sorted(r.id for r in out.collect()) == [2, 3]


def test_merge_uses_presence_not_null_keys(spark):
    target = spark.createDataFrame([(1, 2000, 90, "keep"), (None, 1999, 10, "null key")], SCHEMA)
    source = spark.createDataFrame([(1, 2000, 95, None), (None, 1, 1, "again"), (4, 2004, 50, "new")], SCHEMA)
    assign = {c: F.col(f"s.{c}") for c in ["id", "year", "minutes", "title"]}
    out = ops.merge(target, source, ["id"], when_matched=assign, when_not_matched=assign)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted([(1, 2000, 95, None), (None, 1999, 10, "null key"), (None, 1, 1, "again"),
                          (4, 2004, 50, "new")], key=str)


def test_merge_rejects_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, 2000, 90, "a")], SCHEMA)
    source = spark.createDataFrame([(1, 2000, 1, "x"), (1, 2000, 2, "y")], SCHEMA)
    with pytest.raises(ops.AmbiguousMergeError):
        ops.upsert(target, source, ["id"])


def test_insert_missing_leaves_present_keys(spark):
    target = spark.createDataFrame([(1, 1998, 90, "orig")], SCHEMA)
    source = spark.createDataFrame([(1, 1998, 90, "ORIG"), (2, 2001, 80, "NEW")], SCHEMA)
    got = sorted(tuple(r) for r in ops.insert_missing(target, source, ["id"]).collect())
    assert got == [(1, 1998, 90, "orig"), (2, 2001, 80, "NEW")]


def test_rows_with_keys_once_per_row(spark):
    df = spark.createDataFrame([(1, 2000, 1, "a"), (2, 2001, 1, "b")], SCHEMA)
    assert [r.id for r in ops.rows_with_keys(df, [1, 1, 99, None], "id").collect()] == [1]
    keys = spark.createDataFrame([(1,), (1,), (99,)], "k long")
    assert [r.id for r in ops.rows_with_keys(df, keys, "id").collect()] == [1]


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(0, 5), max_size=12),
       st.dictionaries(st.integers(1, 20), st.integers(0, 5), max_size=12))
def test_upsert_is_idempotent_on_unique_keys(spark, tgt, src):
    t = spark.createDataFrame([(k, v, 0, "t") for k, v in tgt.items()] or [], SCHEMA)
    s = spark.createDataFrame([(k, v, 1, "s") for k, v in src.items()] or [], SCHEMA)
    once = ops.upsert(t, s, ["id"])
    twice = ops.upsert(once, s, ["id"])
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())
    expected = {**{k: (k, v, 0, "t") for k, v in tgt.items()}, **{k: (k, v, 1, "s") for k, v in src.items()}}
    assert sorted(tuple(r) for r in once.collect()) == sorted(expected.values())
