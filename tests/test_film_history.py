from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cinelake.config import Lake
from cinelake.operators import history as hist
from cinelake.plans import history
from cinelake.plans.history import FilmHistory
from cinelake.sources.raw import read_raw

#: Three weekly drops of two films; texts as the film feed delivers them.
DROPS = ["2024-01-01", "2024-01-08", "2024-01-15"]
COLUMNS = ("movieId BIGINT, title STRING, budget STRING, homepage STRING, overview STRING, popularity STRING, "
           "yearReleaseDate STRING, releaseDate STRING, revenue STRING, durationTime STRING, movieStatus STRING, "
           "tagline STRING, voteAverage STRING, voteCount STRING, file_date STRING")


def deliver(spark, folder, budgets):
    """Films 1 and 2 in every drop; film 1 has the given budget in each."""
    rest = (None, None, "1.0", "2010", "2010-05-01", "5", "90", None, None, "7.1", "12")
    rows = [(1, "One", b, *rest, d) for b, d in zip(budgets, DROPS)] + [(2, "Two", "7", *rest, d) for d in DROPS]
    spark.createDataFrame(rows, COLUMNS).write.mode("overwrite").parquet(f"{folder}/raw_movie.parquet")


def versions(stored):
    return sorted((r.from_version, r.to_version, r.budget) for r in stored.rows().where("movie_id = 1").collect())


def files(lake, version):
    return {p.name for p in Path(lake.history("movie"), f"version={version}").glob("*.parquet")}


@pytest.fixture
def films(spark, tmp_path):
    """``films(budgets)`` delivers the drops and returns the raw film table."""
    def deliver_and_read(budgets):
        folder = tmp_path / f"raw{len(list(tmp_path.iterdir()))}"
        deliver(spark, str(folder), budgets)
        return read_raw(spark, str(folder), "movie")
    return deliver_and_read


def test_a_corrected_drop_reaches_the_history(spark, lake, films):
    assert versions(FilmHistory(spark, lake).update(films(["1", "2", "3"]))) == [(1, 2, 1.0), (2, 3, 2.0), (3, None, 3.0)]
    first = files(lake, 1)
    assert versions(FilmHistory(spark, lake).update(films(["1", "1", "3"]))) == [(1, 3, 1.0), (3, None, 3.0)]
    assert files(lake, 1) == first


def test_a_new_drop_copies_no_older_row(spark, lake, films):
    raw = films(["1", "2", "2"])
    history_so_far = FilmHistory(spark, lake).update(raw.where(F.col("file_date") < DROPS[2]))
    before = [files(lake, v) for v in (1, 2)]
    assert versions(history_so_far.update(raw)) == [(1, 2, 1.0), (2, None, 2.0)]
    assert [files(lake, v) for v in (1, 2)] == before
    assert [tuple(r)[3:] for r in history_so_far.summary().orderBy("version").collect()] == [(2, 0), (1, 1)]
    assert FilmHistory(spark, lake).update(raw.where(F.col("file_date") < DROPS[2])).as_of_version(3).count() == 2  # a withdrawn drop leaves no version


def test_a_write_that_fails_loses_no_version(spark, lake, films, monkeypatch):
    raw = films(["1", "2", "3"])
    FilmHistory(spark, lake).update(raw.where(F.col("file_date") < DROPS[2]))
    write = history.replace_partitions

    def fail(rows, path, column):
        broken = F.when(F.col("from_version") == 3, F.raise_error(F.lit("the disk is full"))).otherwise(F.col("title"))
        write(rows.withColumn("title", broken.cast("string")), path, column)

    def stop_half_way(rows, path, column):
        write(rows.where("version = 2"), path, column)
        raise OSError("the machine is gone")

    for fault in (fail, stop_half_way):
        monkeypatch.setattr(history, "replace_partitions", fault)
        corrected = films(["1", "5", "3"]) if fault is stop_half_way else raw
        with pytest.raises(Exception, match="the disk is full|the machine is gone"):
            FilmHistory(spark, lake).update(corrected)
        monkeypatch.setattr(history, "replace_partitions", write)
        middle = 5.0 if fault is stop_half_way else 2.0
        assert versions(FilmHistory(spark, lake).update(corrected)) == [(1, 2, 1.0), (2, 3, middle), (3, None, 3.0)]


def test_expiring_folds_old_versions_and_keeps_later_files(spark, lake, films):
    raw, cutoff = films(["1", "2", "3"]), datetime(2024, 1, 8)
    whole = sorted(map(tuple, FilmHistory(spark, lake).update(raw).summary().collect()))
    latest = files(lake, 3)
    for _ in range(2):
        left = FilmHistory(spark, lake).update(raw).expire(cutoff)
        assert versions(left) == [(2, 3, 2.0), (3, None, 3.0)]
        assert sorted(map(tuple, left.summary().collect())) == whole
    assert files(lake, 3) == latest
    assert spark.read.parquet(lake.history("movie")).where("version = 1").isEmpty()
    with pytest.raises(hist.RetentionError):
        left.as_of_version(1)
    with pytest.raises(hist.RetentionError):
        left.as_of_timestamp(cutoff - timedelta(hours=1))
    assert left.as_of_version(2).count() == left.as_of_timestamp(cutoff).count() == 2
    assert versions(left.update(films(["9", "2", "3"]))) == [(1, 2, 9.0), (2, 3, 2.0), (3, None, 3.0)]
