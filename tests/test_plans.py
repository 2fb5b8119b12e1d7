"""Plan shape: drop filters reach the scan, no Python runs in the jobs, dimensions are broadcast."""

from data_paths import data_dir
from cinelake.plans import marts
from cinelake.plans.silver import latest_films

FOLDER = data_dir("sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dated_mart_pushes_drop_filter_and_broadcasts_dimensions(spark):
    df = marts.genre_ranking(marts.raw_silver(spark, FOLDER), "2025-05-05")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2025-05-05)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "Python" not in text


def test_catalogue_state_reads_only_needed_columns_in_one_shuffle(spark):
    text = plan(latest_films(spark, FOLDER).select("movie_id", "budget"))
    assert "overview" not in text and "homepage" not in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text
