from pyspark.sql import functions as F

from data_paths import data_dir
from cinelake.plans.silver import silver_from_raw
from cinelake.sinks.tables import read_table
from cinelake.sources.feeds import MOVIE, silver_schema
from cinelake.sources.raw import read_raw
from cinelake.streaming.movie_stream import film_stream, start_film_ingestion

SMALL = data_dir("sf0.001")


def test_stream_survives_restart_and_repeats(spark, lake, tmp_path):
    raw = read_raw(spark, SMALL, MOVIE)
    drops = sorted(r[0] for r in raw.select("file_date").distinct().collect())
    source = tmp_path / "incoming"
    # Deliveries arrive out of order, and one drop is delivered twice.
    for i, d in enumerate(reversed(drops)):
        raw.where(F.col("file_date") == d).coalesce(1).write.parquet(str(source / f"part={i:02d}"))
    raw.where(F.col("file_date") == drops[0]).coalesce(1).write.parquet(str(source / "part=99"))
    files = str(source / "part=*")

    first = start_film_ingestion(spark, film_stream(spark, files, base_path=str(source), max_files_per_trigger=1),
                                 lake)
    first.processAllAvailable()
    first.stop()
    second = start_film_ingestion(spark, film_stream(spark, files, base_path=str(source), max_files_per_trigger=3),
                                  lake)
    second.awaitTermination()

    got = read_table(spark, lake.silver("movie"), silver_schema(MOVIE)).drop("ingestion_date", "environment")
    want = silver_from_raw(spark, SMALL, MOVIE)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0
