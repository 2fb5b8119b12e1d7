"""Streaming ingestion of the film feed into the silver film table.

The feed's files are read as a stream with the declared schema; each
micro-batch is conformed (typed, renamed, one copy of each row) and merged
into silver ``movie`` partitioned by ``file_date``:

- a row already stored (same drop, same content) is skipped, so a row seen
  twice, or a batch replayed after a restart, is written once;
- a row whose film id already holds a different row in the same drop, or two
  such rows in one batch, fails the query;
- new rows are appended with the batch's processing time as ``ingestion_date``.

Progress is kept in a checkpoint folder, so a restarted query resumes after
the last committed batch.  Only the drops a batch touches are read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.config import Lake, RunStamp
from cinelake.operators.conform import conform, key_conflicts, stamp
from cinelake.plans.ingest import FeedConflictError
from cinelake.sinks.tables import read_table
from cinelake.sources.feeds import DROP_COLUMN, MOVIE, silver_schema


def film_stream(spark: SparkSession, files: str, base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw film feed as a stream over a folder (or glob) of Parquet files."""
    reader = spark.readStream.schema(MOVIE.raw_schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)


def merge_batch(spark: SparkSession, lake: Lake, batch: DataFrame, environment: str) -> None:
    """Merge one micro-batch of raw film rows into silver ``movie``."""
    path = lake.silver("movie")
    delivered = conform(batch, MOVIE)
    if key_conflicts(delivered, MOVIE).limit(1).count() > 0:
        raise FeedConflictError("movie: a film id holds different rows within one drop")
    drops = [r[0] for r in delivered.select(DROP_COLUMN).distinct().collect()]
    if not drops:
        return
    stored = read_table(spark, path, silver_schema(MOVIE)).where(F.col(DROP_COLUMN).isin(drops))
    cols = MOVIE.business_columns + [DROP_COLUMN]
    d, s = delivered.alias("d"), stored.select(*cols).alias("s")
    fresh = d.join(s, _all_equal("d", "s", cols), "left_anti")
    clash = fresh.alias("f").join(
        stored.select("movie_id", DROP_COLUMN).alias("s"),
        (F.col("f.movie_id") == F.col("s.movie_id")) & (F.col(f"f.{DROP_COLUMN}") == F.col(f"s.{DROP_COLUMN}")),
        "left_semi",
    )
    if clash.limit(1).count() > 0:
        raise FeedConflictError("movie: a film id already holds a different row in this drop")
    run = RunStamp(environment, datetime.now().replace(microsecond=0))
    stamp(fresh, run).write.mode("append").partitionBy(DROP_COLUMN).parquet(path)


def _all_equal(a: str, b: str, cols: list[str]):
    cond = None
    for c in cols:
        term = F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def start_film_ingestion(spark: SparkSession, stream: DataFrame, lake: Lake, environment: str = "dev",
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming load; with ``available_now`` it stops once all present files are processed."""
    writer = (
        stream.writeStream.foreachBatch(lambda df, _: merge_batch(spark, lake, df, environment))
        .option("checkpointLocation", lake.state("movie_stream_checkpoint"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest_movie_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw film table into silver ``movie`` until caught up; return the table."""
    lake = Lake.for_job(spark, source_dir, "ingest_movie_stream")
    base = source_dir.rstrip("/")
    stream = film_stream(spark, f"{base}/raw_movie.parque[t]", base_path=base)
    start_film_ingestion(spark, stream, lake).awaitTermination()
    return read_table(spark, lake.silver("movie"), silver_schema(MOVIE))
