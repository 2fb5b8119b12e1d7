from datetime import datetime

import pytest

from cinelake.operators import history as hist

SCHEMA = "id long, title string, year int"
T1, T2, T3 = datetime(2025, 3, 3), datetime(2025, 3, 10), datetime(2025, 3, 17)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_commit_versions_read_back_and_reapply_changes_nothing(spark):
    s1 = spark.createDataFrame([(1, "a", 2000), (2, "b", None)], SCHEMA)
    s2 = spark.createDataFrame([(1, "A", 2000), (2, "b", None), (3, "c", 2010)], SCHEMA)
    s3 = spark.createDataFrame([(1, "A", 2000), (3, "c", 2010)], SCHEMA)
    h = hist.empty_history(s1)
    h = hist.commit(h, s1, ["id"], 1, T1)
    h = hist.commit(h, s2, ["id"], 2, T2)
    h = hist.commit(h, s3, ["id"], 3, T3)
    again = hist.commit(h, s3, ["id"], 3, T3)
    assert rows(again) == rows(h)
    assert rows(hist.as_of_version(h, 1)) == rows(s1)
    assert rows(hist.as_of_version(h, 2)) == rows(s2)
    assert rows(hist.as_of_version(h, 3)) == rows(s3)
    assert rows(hist.as_of_version(h, 0)) == []
    assert rows(hist.as_of_timestamp(h, datetime(2025, 3, 12))) == rows(s2)
    assert rows(hist.as_of_timestamp(h, T2)) == rows(s2)
    summary = {r.version: (r.rows_opened, r.rows_closed) for r in hist.summary(h).collect()}
    assert summary == {1: (2, 0), 2: (2, 1), 3: (0, 1)}


def test_expire_keeps_current_rows_and_rejects_old_reads(spark):
    s1 = spark.createDataFrame([(1, "a", 2000)], SCHEMA)
    s2 = spark.createDataFrame([(1, "b", 2000)], SCHEMA)
    h = hist.commit(hist.commit(hist.empty_history(s1), s1, ["id"], 1, T1), s2, ["id"], 2, T2)
    kept = hist.expire(h, T3)
    assert [(r.title, r.to_version) for r in kept.collect()] == [("b", None)]
    with pytest.raises(hist.RetentionError):
        hist.as_of_version(kept, 1, horizon=2)
    with pytest.raises(hist.RetentionError):
        hist.as_of_timestamp(kept, T1, horizon=T3)
