from cinelake.config import Lake, RunStamp
from cinelake.plans import ingest
from cinelake.plans.catalog_tables import register_tables, run_publish_catalog_tables
from cinelake.plans.silver import drop_dates
from data_paths import data_dir


def test_every_table_is_selectable_by_name_and_publishing_again_changes_nothing(spark):
    folder = data_dir("sf0.001")
    first = {(r[0], r[1]): r[2] for r in run_publish_catalog_tables(spark, folder).collect()}
    assert len(first) == 17 and all(first.values())
    assert first == {(r[0], r[1]): r[2] for r in run_publish_catalog_tables(spark, folder).collect()}


def test_a_drop_loaded_later_shows_under_the_same_name(spark, tmp_path):
    folder, lake = data_dir("sf0.001"), Lake(str(tmp_path))
    raw, drops = ingest.raw_tables(spark, folder), drop_dates(spark, folder)
    seen = []
    for drop in drops[:2]:
        ingest.ingest_drops(spark, lake, raw, [drop], RunStamp(), ["genre"])
        register_tables(spark, lake)
        seen.append({r[0] for r in spark.sql("SELECT DISTINCT file_date FROM movie_silver.genre").collect()})
    assert seen == [{drops[0]}, set(drops[:2])]
