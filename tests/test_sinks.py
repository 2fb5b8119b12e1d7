
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.sinks.tables import (create_table_as_select, overwrite_table, read_table, replace_partitions,
                                   save_table)
from cinelake.sources.raw import read_untyped_csv

SCHEMA = "id long, name string, file_date string"


def test_replace_partitions_leaves_other_drops(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], SCHEMA)
    replace_partitions(first, path, "file_date")
    replace_partitions(spark.createDataFrame([(3, "c", "d2")], SCHEMA), path, "file_date")
    assert sorted(tuple(r) for r in read_table(spark, path, SCHEMA).collect()) == [(1, "a", "d1"), (3, "c", "d2")]


def test_whole_rewrite_empties_a_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    overwrite_table(spark.createDataFrame([(1, "a", "d1"), (2, "b", "d2")], SCHEMA), path, "file_date")
    overwrite_table(spark.createDataFrame([(1, "a", "d1")], SCHEMA), path, "file_date")
    assert read_table(spark, path, SCHEMA).where(F.col("file_date") == "d2").count() == 0


def test_managed_external_and_ctas_tables(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "d1"), (1, "a", "d1")], SCHEMA)
    save_table(df, "sink_test_managed", mode="overwrite")
    save_table(df, "sink_test_external", path=str(tmp_path / "ext"), mode="overwrite", partition_by="file_date")
    assert spark.table("sink_test_managed").count() == 2
    assert spark.table("sink_test_external").count() == 2
    ctas = create_table_as_select(spark, "sink_test_ctas", "SELECT id, count(*) AS n FROM sink_test_managed GROUP BY id",
                                  path=str(tmp_path / "ctas"), replace=True)
    assert [tuple(r) for r in ctas.collect()] == [(1, 2)]
    for t in ("sink_test_managed", "sink_test_external", "sink_test_ctas"):
        spark.sql(f"DROP TABLE IF EXISTS {t}")


def test_untyped_csv_reads_header_as_a_row(spark, tmp_path):
    path = str(tmp_path / "c.csv")
    # A made-up language row for the test.
    with open(path, "w") as f:
        f.write("languageId,languageName\n1,Zénenic\n")
    rows = [tuple(r) for r in read_untyped_csv(spark, path).collect()]
    assert rows == [("languageId", "languageName"), ("1", "Zénenic")]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=20),
       st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=10))
def test_semi_and_anti_joins_partition_the_left_side(spark, left, right):
    l = spark.createDataFrame([(i, k) for i, k in enumerate(left)] or [], "i int, k int")
    r = spark.createDataFrame([(k,) for k in right] or [], "k int")
    semi = {x.i for x in l.join(r, "k", "left_semi").collect()}
    anti = {x.i for x in l.join(r, "k", "left_anti").collect()}
    assert semi | anti == set(range(len(left))) and not semi & anti
    assert semi == {i for i, k in enumerate(left) if k is not None and k in right}
