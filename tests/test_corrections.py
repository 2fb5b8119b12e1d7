"""Changes to stored tables: only what they touch is written again."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from oracle import assert_same
from cinelake.config import Lake
from cinelake.operators.compare import state_difference
from cinelake.plans import corrections, filmography, history, ingest, marts
from cinelake.sinks.tables import delete_stored_rows, overwrite_table, read_table, replace_partitions, update_stored_rows
from cinelake.sources.feeds import FEEDS, silver_schema

SMALL = data_dir("sf0.001")
SCHEMA = "id INT, name STRING, year INT"
ROWS = [(1, "a", 2000), (2, "b", 2000), (3, "c", 2001), (4, None, None), (5, "e", None), (6, "f", 2002)]


def _files(path):
    return {str(p.relative_to(path)) for p in Path(path).rglob("*.parquet")}


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_partitions(spark.createDataFrame(ROWS, SCHEMA), path, "year")
    return path


def test_update_writes_only_partitions_with_a_match(spark, table):
    before = _files(table)
    assert sorted(update_stored_rows(spark, table, SCHEMA, "year", [(F.col("id").isin(1, 5), {"name": F.lit("x")})]), key=str) == [2000, None]
    assert {f for f in before if "2001" in f or "2002" in f} == {f for f in _files(table) & before}
    got = {tuple(r) for r in read_table(spark, table, SCHEMA).collect()}
    assert got == {(i, "x" if i in (1, 5) else n, y) for i, n, y in ROWS}
    assert update_stored_rows(spark, table, SCHEMA, "year", [(F.col("id") == 9, {"name": F.lit("x")})]) == []
    with pytest.raises(ValueError):
        update_stored_rows(spark, table, SCHEMA, "year", [(F.col("id") == 1, {"year": F.lit(1)})])


def test_delete_empties_partitions_and_leaves_no_copy(spark, table):
    before = _files(table)
    doomed = F.col("name").isin("a", "c", "e")
    assert sorted(delete_stored_rows(spark, table, SCHEMA, "year", doomed), key=str) == [(2000, 1, 1), (2001, 1, 0), (None, 1, 1)]
    assert {r.id for r in read_table(spark, table, SCHEMA).collect()} == {2, 4, 6}
    assert {f for f in _files(table) & before} == {f for f in before if "2002" in f}
    assert delete_stored_rows(spark, table, SCHEMA, "year", doomed) == []


def test_difference_counts_repeats_and_ignores_rounding(spark):
    schema = "k STRING, v DOUBLE"
    before = spark.createDataFrame([("a", 0.1 + 0.2), ("b", 1.0), ("b", 1.0), ("c", None), ("z", -0.0)], schema)
    after = spark.createDataFrame([("a", 0.3), ("b", 1.0), ("c", None), ("c", None), ("d", 1.0), ("z", 0.0)], schema)
    assert tuple(state_difference(before, after, ["k", "v"]).first()) == (5, 6, 1, 2)
    assert tuple(state_difference(before.limit(0), after.limit(0), ["k", "v"]).first()) == (0, 0, 0, 0)


def test_erased_people_are_nowhere_left(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(corrections.Lake, "for_job", staticmethod(lambda *_: Lake(str(tmp_path))))
    assert_same(corrections.run_erase_people(spark, SMALL), SMALL, corrections.ERASE_PEOPLE_SQL)
    ids = spark.read.parquet(f"{SMALL}/raw_person.parquet").select("personId").distinct().orderBy(F.desc_nulls_last("personId")).limit(10)
    people = {r[0] for r in ids.collect()}
    folders = {str(p.parent) for p in tmp_path.rglob("*.parquet") if p.is_file()}
    with_people = [df for df in map(spark.read.parquet, folders) if "person_id" in df.columns]
    assert len(with_people) > 2
    assert all(df.where(F.col("person_id").isin(people)).isEmpty() for df in with_people)
    assert corrections.erase_people(spark, Lake(str(tmp_path)), [*people, -1]).isEmpty()


def test_erasure_takes_only_the_peoples_rows_from_the_filmography(spark, lake):
    # Made-up rows; no other table is stored from which the filmography could be built again.
    rows = [(1, "A", 2000, p, f"P{p}", "Hero") for p in (1, 2, 3)]
    path = lake.gold(filmography.FILMOGRAPHY_TABLE)
    overwrite_table(spark.createDataFrame(rows, filmography.FILMOGRAPHY_SCHEMA), path)
    assert corrections.erase_people(spark, lake, [2]).isEmpty()
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [rows[0], rows[2]]


def test_reloaded_drop_equals_a_correct_first_delivery(spark, tmp_path):
    raw = ingest.raw_tables(spark, SMALL)
    drop = ingest.all_drops(spark, raw)[2]

    def corrected(feed):
        rows, of_drop = raw(feed), F.col("file_date") == drop
        if feed.name == "movie":
            return rows.where(~(of_drop & (F.col("movieId") % 2 == 0)))
        return rows.where(~of_drop) if feed.name == "movie_genre" else rows

    lake, other = Lake(str(tmp_path / "a")), Lake(str(tmp_path / "b"))
    corrections.load_everything(spark, lake, raw)
    kept = {f for f in _files(lake.silver("movie")) if drop not in f}
    changed = {r.table_name: r for r in corrections.reload_drop(spark, lake, corrected, drop).collect()}
    assert {"movie", "movie_genre", marts.GENRE_LANGUAGE_TABLE, marts.GENRE_RANKING_TABLE, marts.FINANCE_TABLE, "film_history"} <= set(changed)
    assert all(r.rows_after - r.rows_before == r.rows_added - r.rows_removed for r in changed.values())
    assert kept == {f for f in _files(lake.silver("movie")) if drop not in f}

    corrections.load_everything(spark, other, corrected)
    states = {f: [read_table(spark, x.silver(f), silver_schema(FEEDS[f])).drop("ingestion_date") for x in (lake, other)] for f in FEEDS}
    states |= {t: [read_table(spark, x.gold(t), s) for x in (lake, other)] for t, s in marts.GOLD_SCHEMAS.items()}
    states["history"] = [history.FilmHistory(spark, x).rows() for x in (lake, other)]
    for name, (got, want) in states.items():
        assert tuple(state_difference(got, want, got.columns).first())[2:] == (0, 0), name
    assert corrections.reload_drop(spark, lake, corrected, drop).isEmpty()
