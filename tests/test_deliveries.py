"""Round trips: a drop written as the feeds' own files reads back as the raw rows."""

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from cinelake.sources.feeds import FEEDS
from cinelake.sources.raw import read_delivery, read_raw

SMALL = data_dir("sf0.001")


def write_as_delivered(df, feed, root, drop):
    rows = df.where(F.col("file_date") == drop).drop("file_date")
    path = f"{root}/{drop}/{feed.delivery.path}"
    if feed.delivery.format == "csv":
        rows.coalesce(2).write.option("header", "true").csv(path)
    else:
        rows.coalesce(2).write.json(path)
    return rows


@pytest.mark.parametrize("name", [n for n in FEEDS if n not in ("person", "movie")])
def test_delivery_round_trip(spark, tmp_path, name):
    feed = FEEDS[name]
    raw = read_raw(spark, SMALL, feed)
    drop = raw.agg(F.max("file_date")).first()[0]
    expected = write_as_delivered(raw, feed, str(tmp_path), drop)
    # JSON written by Spark is one object per line; read it as such.
    got = read_delivery(spark, str(tmp_path), drop, feed, options={"multiLine": "false"})
    assert got.drop("file_date").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.drop("file_date")).count() == 0
    assert {r[0] for r in got.select("file_date").distinct().collect()} == {drop}


def test_nested_person_json_round_trip(spark, tmp_path):
    feed = FEEDS["person"]
    raw = read_raw(spark, SMALL, feed)
    drop = raw.agg(F.min("file_date")).first()[0]
    expected = write_as_delivered(raw, feed, str(tmp_path), drop)
    got = read_delivery(spark, str(tmp_path), drop, feed).drop("file_date")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
