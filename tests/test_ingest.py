import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from cinelake.config import RunStamp
from cinelake.plans import ingest
from cinelake.plans.silver import silver_from_raw
from cinelake.sinks.tables import read_table
from cinelake.sources.feeds import FEEDS, silver_schema

SMALL = data_dir("sf0.001")


def stored(spark, lake, name):
    return read_table(spark, lake.silver(name), silver_schema(FEEDS[name]))


def business(df, name):
    return sorted((tuple(r) for r in df.select(*FEEDS[name].business_columns, "file_date").collect()), key=str)


def test_rerun_of_a_drop_leaves_table_unchanged_and_other_drops_alone(spark, lake):
    raw = ingest.raw_tables(spark, SMALL)
    drops = ingest.all_drops(spark, raw)
    ingest.ingest_drops(spark, lake, raw, drops[:2], RunStamp("test"))
    first = sorted(tuple(r) for r in stored(spark, lake, "movie").collect())
    written = ingest.load_feed(spark, lake, FEEDS["movie"], raw(FEEDS["movie"]), [drops[0]], RunStamp("test"))
    assert written == []
    assert sorted(tuple(r) for r in stored(spark, lake, "movie").collect()) == first
    ingest.load_feed(spark, lake, FEEDS["movie"], raw(FEEDS["movie"]), [drops[2]], RunStamp("test"))
    after = stored(spark, lake, "movie")
    kept = sorted(tuple(r) for r in after.where(F.col("file_date").isin(drops[:2])).collect())
    assert kept == first


@pytest.mark.parametrize("name", list(FEEDS))
def test_each_feed_loads_its_silver_rows(spark, lake, name):
    raw = ingest.raw_tables(spark, SMALL)
    drop = ingest.all_drops(spark, raw)[-1]
    ingest.load_feed(spark, lake, FEEDS[name], raw(FEEDS[name]), [drop], RunStamp("test"))
    got = stored(spark, lake, name)
    assert {r.environment for r in got.select("environment").distinct().collect()} <= {"test"}
    assert got.select("ingestion_date").distinct().count() <= 1
    expected = silver_from_raw(spark, SMALL, name, drops=drop)
    assert business(got, name) == business(expected, name)


def test_conflicting_rows_fail_the_load_and_write_nothing(spark, lake):
    # Made-up film rows: the same id twice in one drop with different titles.
    raw = spark.createDataFrame(
        [(1, "One", "2025-03-03"), (1, "Uno", "2025-03-03"), (2, "Two", "2025-03-03")],
        "movieId long, title string, file_date string",
    )
    for c in ["budget", "homepage", "overview", "popularity", "yearReleaseDate", "releaseDate", "revenue",
              "durationTime", "movieStatus", "tagline", "voteAverage", "voteCount"]:
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    with pytest.raises(ingest.FeedConflictError):
        ingest.load_feed(spark, lake, FEEDS["movie"], raw, ["2025-03-03"], RunStamp("test"))
    assert stored(spark, lake, "movie").count() == 0


def test_incremental_load_resumes_after_a_stop(spark, lake, tmp_path):
    raw = ingest.raw_tables(spark, SMALL)

    class Stop(Exception):
        pass

    def stop_after_two(batch):
        if batch[-1] == ingest.all_drops(spark, raw)[1]:
            raise Stop()

    with pytest.raises(Stop):
        ingest.ingest_incremental(spark, lake, raw, batch_size=1, after_batch=stop_after_two)
    assert len(ingest.finished_drops(spark, lake)) == 2
    counts = ingest.ingest_incremental(spark, lake, raw, batch_size=3)
    from cinelake.config import Lake

    clean = Lake(str(tmp_path / "clean"))
    ingest.ingest_incremental(spark, clean, raw)
    for name in FEEDS:
        assert business(stored(spark, lake, name), name) == business(stored(spark, clean, name), name)
    assert counts.count() == 12 * len(ingest.all_drops(spark, raw))


def test_loading_a_feed_reports_the_rows_of_its_drop(spark, caplog):
    with caplog.at_level("INFO", logger="cinelake.plans.ingest"):
        rows = ingest.run_ingest_country(spark, SMALL).count()
    assert [r.args[2] for r in caplog.records] == [rows]
