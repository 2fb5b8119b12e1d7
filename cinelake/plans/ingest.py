"""Bronze to silver: load drops of the twelve feeds into partitioned tables.

One generic job loads any feed from its declaration (``sources.feeds``) for
any set of drops in a single Spark job per feed:

- *replace* feeds: the drops' partitions are replaced by the delivered rows;
- *upsert* feeds: stored rows of the drops whose key (which includes the drop)
  is not delivered again stay, delivered rows replace or add the rest, and a
  key held by two different rows in one drop fails the load before anything
  is written.

A drop whose stored partition already has exactly the new content (same
content fingerprint) is not rewritten, so a re-run leaves the table as it
was, audit columns included.  Partition replacement is Spark's dynamic
overwrite, so a failed write never leaves a drop deleted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import Lake, RunStamp
from cinelake.operators.conform import conform, key_conflicts, stamp
from cinelake.operators.fingerprint import partition_fingerprints
from cinelake.plans import sql
from cinelake.plans.silver import last_drop
from cinelake.sinks.tables import discard, empty_partitions, materialize, read_table, replace_partitions
from cinelake.sources.feeds import DROP_COLUMN, FEEDS, RAW_TABLES, UPSERT, Feed, silver_schema
from cinelake.sources.raw import only_drops, read_raw

LOG = logging.getLogger(__name__)

RawReader = Callable[[Feed], DataFrame]


class FeedConflictError(RuntimeError):
    """Two different rows of one drop share a key that must be unique."""


def raw_tables(spark: SparkSession, source_dir: str) -> RawReader:
    """Raw feeds from a folder of raw tables."""
    return lambda feed: read_raw(spark, source_dir, feed)


def _null_safe_anti(stored: DataFrame, delivered: DataFrame, key: list[str]) -> DataFrame:
    keys = delivered.select(*[F.col(k).alias(f"_k_{k}") for k in key]).dropDuplicates()
    cond = None
    for k in key:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return stored.join(keys, cond, "left_anti")


def refuse_conflicts(rows: DataFrame, feed: Feed) -> None:
    """Fail if a drop holds two different rows for one key; ``rows`` are conformed rows."""
    if key_conflicts(rows, feed).limit(1).count() > 0:
        raise FeedConflictError(f"{feed.name}: a key holds different rows within one drop")


def load_feed(
    spark: SparkSession, lake: Lake, feed: Feed, raw: DataFrame, drops: list[str], run: RunStamp
) -> list[str]:
    """Load the given drops of one feed; returns the drops whose partitions were written."""
    path = lake.silver(feed.name)
    schema = silver_schema(feed)
    delivered = conform(only_drops(raw, drops), feed)
    stored = read_table(spark, path, schema).where(F.col(DROP_COLUMN).isin(drops))
    compared = [*feed.business_columns, "environment"]
    before = partition_fingerprints(stored, DROP_COLUMN, compared)

    if feed.mode == UPSERT and feed.conflict_check:
        refuse_conflicts(delivered, feed)
    new, scratch = stamp(delivered, run), None
    if before and feed.mode == UPSERT:
        # Stored rows whose key is not delivered again stay.  The result reads
        # the table it replaces, so it is materialised first.
        key = list(feed.key) + [DROP_COLUMN]
        scratch = lake.scratch(f"upsert-{feed.name}")
        new = materialize(_null_safe_anti(stored, delivered, key).unionByName(new), scratch)

    if before:
        after = partition_fingerprints(new, DROP_COLUMN, compared)
        gone = [d for d in before if d not in after]
        empty_partitions(new, path, DROP_COLUMN, gone)
        changed = [d for d in after if after[d] != before.get(d)]
        if changed:
            replace_partitions(new.where(F.col(DROP_COLUMN).isin(changed)), path, DROP_COLUMN)
        if scratch:
            discard(spark, scratch)
        return gone + changed
    replace_partitions(new, path, DROP_COLUMN)
    return drops


def silver_counts(spark: SparkSession, lake: Lake, drops: list[str], feeds: Iterable[str] | None = None) -> DataFrame:
    """Rows per (feed, drop) in the stored silver tables, zero included, for the given drops."""
    names = list(feeds or FEEDS)
    grid = spark.createDataFrame([(f, d) for f in names for d in drops], "feed string, file_date string")
    parts = []
    for name in names:
        counted = (
            read_table(spark, lake.silver(name), silver_schema(FEEDS[name]))
            .where(F.col(DROP_COLUMN).isin(drops))
            .groupBy(DROP_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("feed"), DROP_COLUMN, "row_count")
        )
        parts.append(counted)
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return (
        grid.join(counts, ["feed", DROP_COLUMN], "left")
        .select("feed", DROP_COLUMN, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )


def ingest_drops(
    spark: SparkSession, lake: Lake, raw: RawReader, drops: list[str], run: RunStamp,
    feeds: Iterable[str] | None = None, parallelism: int = 4,
) -> None:
    """Load the given drops of every feed, one Spark job chain per feed.

    Feeds are independent tables, so up to ``parallelism`` of them are
    submitted at once from driver threads and share the cluster, instead of
    each small load waiting for the previous one.  A failure in any feed fails
    the whole load once the others finish; feeds already loaded keep their new
    partitions.
    """
    names = list(feeds or FEEDS)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {n: pool.submit(load_feed, spark, lake, FEEDS[n], raw(FEEDS[n]), drops, run) for n in names}
    errors = {n: f.exception() for n, f in futures.items() if f.exception() is not None}
    if len(errors) == 1:
        raise next(iter(errors.values()))
    if errors:
        raise RuntimeError(f"loading failed for feeds {sorted(errors)}") from next(iter(errors.values()))


def ingest_drop(spark: SparkSession, lake: Lake, raw: RawReader, drop: str, environment: str = "dev") -> DataFrame:
    """Load all twelve feeds of one drop; rows per feed in the drop's partitions after the load."""
    ingest_drops(spark, lake, raw, [drop], RunStamp(environment))
    return silver_counts(spark, lake, [drop]).select("feed", "file_date", "row_count")


def all_drops(spark: SparkSession, raw: RawReader) -> list[str]:
    """Distinct drop dates over the twelve feeds, ascending (one short list of dates)."""
    dates = None
    for feed in FEEDS.values():
        d = raw(feed).select(DROP_COLUMN).distinct()
        dates = d if dates is None else dates.union(d)
    return [r[0] for r in dates.distinct().orderBy(DROP_COLUMN).collect()]


LEDGER_SCHEMA = "file_date STRING, environment STRING, finished_at TIMESTAMP"


def finished_drops(spark: SparkSession, lake: Lake) -> set[str]:
    ledger = read_table(spark, lake.state("ingest_ledger"), LEDGER_SCHEMA)
    return {r[0] for r in ledger.select(DROP_COLUMN).distinct().collect()}


def _record_finished(spark: SparkSession, lake: Lake, drops: list[str], run: RunStamp) -> None:
    rows = [(d, run.environment, run.started_at) for d in drops]
    spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(lake.state("ingest_ledger"))


def ingest_incremental(
    spark: SparkSession,
    lake: Lake,
    raw: RawReader,
    environment: str = "dev",
    batch_size: int | None = None,
    after_batch: Callable[[list[str]], None] | None = None,
) -> DataFrame:
    """Load every drop not yet loaded, oldest first, resuming after a stop.

    A ledger of finished drops is kept in the lake; a drop is recorded only
    after all twelve feeds are written, so a drop interrupted midway is loaded
    again in full and a finished one is never loaded again.  Pending drops are
    loaded ``batch_size`` at a time (all at once by default: each feed is then
    one Spark job whatever the number of drops, and partitions of different
    drops never interact).  If a batch fails, its drops are loaded one by one,
    so that every drop before the faulty one is finished and recorded.  Returns rows per drop and feed for every drop.
    """
    drops = all_drops(spark, raw)
    done = finished_drops(spark, lake)
    pending = [d for d in drops if d not in done]
    size = batch_size or max(len(pending), 1)
    for i in range(0, len(pending), size):
        batch = pending[i:i + size]
        run = RunStamp(environment)
        try:
            ingest_drops(spark, lake, raw, batch, run)
        except Exception:
            if len(batch) == 1:
                raise
            # One faulty drop must not hold back those before it: go on drop by drop up to the fault.
            return ingest_incremental(spark, lake, raw, environment, 1, after_batch)
        _record_finished(spark, lake, batch, run)
        if after_batch is not None:
            after_batch(batch)
    return silver_counts(spark, lake, drops).select("file_date", "feed", "row_count")


def partition_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows per stored silver partition, for every table; empty partitions do not appear."""
    parts = []
    for name, feed in FEEDS.items():
        parts.append(
            read_table(spark, lake.silver(name), silver_schema(feed))
            .groupBy(DROP_COLUMN)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), DROP_COLUMN, "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over raw tables ---------------------------------------------------


def _run_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Load the latest drop of one feed, log its row count and return its stored rows."""
    drop = last_drop(spark, source_dir)
    lake = Lake.for_job(spark, source_dir, f"ingest_{name}")
    feed = FEEDS[name]
    load_feed(spark, lake, feed, read_raw(spark, source_dir, feed), [drop], RunStamp())
    rows = read_table(spark, lake.silver(name), silver_schema(feed)).where(F.col(DROP_COLUMN) == F.lit(drop))
    LOG.info("%s, drop %s: %d rows", name, drop, rows.count())
    return rows


def run_ingest_movie(spark, source_dir):
    return _run_feed(spark, source_dir, "movie")


def run_ingest_language(spark, source_dir):
    return _run_feed(spark, source_dir, "language")


def run_ingest_genre(spark, source_dir):
    return _run_feed(spark, source_dir, "genre")


def run_ingest_country(spark, source_dir):
    return _run_feed(spark, source_dir, "country")


def run_ingest_person(spark, source_dir):
    return _run_feed(spark, source_dir, "person")


def run_ingest_movie_genre(spark, source_dir):
    return _run_feed(spark, source_dir, "movie_genre")


def run_ingest_movie_cast(spark, source_dir):
    return _run_feed(spark, source_dir, "movie_cast")


def run_ingest_language_role(spark, source_dir):
    return _run_feed(spark, source_dir, "language_role")


def run_ingest_production_company(spark, source_dir):
    return _run_feed(spark, source_dir, "production_company")


def run_ingest_movie_company(spark, source_dir):
    return _run_feed(spark, source_dir, "movie_company")


def run_ingest_movie_language(spark, source_dir):
    return _run_feed(spark, source_dir, "movie_language")


def run_ingest_production_country(spark, source_dir):
    return _run_feed(spark, source_dir, "production_country")


def run_ingest_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all twelve feeds of the latest drop and report rows per feed."""
    lake = Lake.for_job(spark, source_dir, "ingest_drop")
    return ingest_drop(spark, lake, raw_tables(spark, source_dir), last_drop(spark, source_dir))


def run_ingest_all_drops_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every drop not yet loaded and report rows per drop and feed."""
    lake = Lake.for_job(spark, source_dir, "ingest_all_drops_incremental")
    return ingest_incremental(spark, lake, raw_tables(spark, source_dir))


def run_partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every drop, then count rows per drop in each silver table."""
    lake = Lake.for_job(spark, source_dir, "partition_row_counts")
    ingest_incremental(spark, lake, raw_tables(spark, source_dir))
    return partition_row_counts(spark, lake)


# ---- reference SQL ----------------------------------------------------------

_SILVER_COUNT_SOURCES = {
    "movie": "SELECT file_date FROM silver_movie",
    "person": "SELECT file_date FROM (SELECT DISTINCT personId, personName, file_date FROM raw_person)",
    "movie_genre": "SELECT file_date FROM (SELECT DISTINCT movieId, genreId, file_date FROM raw_movie_genre)",
}


def _count_source(name: str) -> str:
    return _SILVER_COUNT_SOURCES.get(name, f"SELECT file_date FROM {FEEDS[name].raw_table}")


_ALL_COUNTS = " UNION ALL ".join(
    f"SELECT '{n}' AS feed, file_date, count(*) AS row_count FROM ({_count_source(n)}) GROUP BY file_date"
    for n in FEEDS
)
_ALL_DROPS = " UNION ".join(f"SELECT DISTINCT file_date FROM {t}" for t in RAW_TABLES)
_FEED_NAMES = " UNION ALL ".join(f"SELECT '{n}' AS feed" for n in FEEDS)

INGEST_DROP_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, f"counts AS ({_ALL_COUNTS})") + f"""SELECT f.feed,
  {sql.LAST_DROP} AS file_date, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM ({_FEED_NAMES}) f LEFT JOIN counts c ON c.feed = f.feed AND c.file_date = {sql.LAST_DROP}"""

INGEST_ALL_DROPS_INCREMENTAL_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, f"counts AS ({_ALL_COUNTS})") + f"""SELECT
  d.file_date, f.feed, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
FROM ({_ALL_DROPS}) d CROSS JOIN ({_FEED_NAMES}) f
LEFT JOIN counts c ON c.feed = f.feed AND c.file_date = d.file_date"""

PARTITION_ROW_COUNTS_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, f"counts AS ({_ALL_COUNTS})") + """SELECT
  feed AS table_name, file_date, CAST(row_count AS BIGINT) AS row_count FROM counts"""
