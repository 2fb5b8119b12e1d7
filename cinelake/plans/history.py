"""Row history of the film table.

Drop k (in date order) is version k, at the drop's date at midnight; the film
table's state at version k is the catalogue's current state over drops up to
k.  A version is stored as a partition of its own that holds only the films it
changed, so a new version copies no old row.  Where a row's validity ends is
found when reading: it is the film's next row.

Each partition also has a line about its version, a row without ``movie_id``:
how many rows it opened and closed, and a digest of all drops up to it.  A
version is complete once its line is there, and is applied again when the drops
no longer give that digest.  So a failed or half-finished write is made good by
the next run, and a corrected drop reaches every version after it.

Expiry folds the oldest partitions into one, which holds each film's last row
among them, and leaves the files of later versions alone.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.config import Lake
from cinelake.operators import history as hist
from cinelake.operators.dedupe import latest_per_key
from cinelake.operators.fingerprint import partition_fingerprints
from cinelake.plans import sql
from cinelake.plans.silver import FILM_COLUMNS, drop_dates, latest_films, silver_rows
from cinelake.sinks.tables import empty_partitions, materialize, overwrite_table, read_table, replace_partitions
from cinelake.sources.raw import only_drops, read_raw

OUTPUT = FILM_COLUMNS + ["from_version", "to_version", "from_ts", "to_ts"]
RETENTION = timedelta(days=7)
OPERATION = "MERGE"

STORED_SCHEMA = (
    "movie_id BIGINT, title STRING, budget DOUBLE, popularity DOUBLE, year_release_date INT, release_date DATE, "
    "revenue DOUBLE, vote_average DOUBLE, duration_time INT, vote_count INT, from_version INT, from_ts TIMESTAMP, "
    "drops STRING, rows_opened BIGINT, rows_closed BIGINT, version INT"
)


def drop_time(drop: str) -> datetime:
    return datetime.strptime(drop, "%Y-%m-%d")

#: What a version is made from, as delivered.
_DELIVERED = ["movieId", "title", "budget", "popularity", "yearReleaseDate", "releaseDate", "revenue", "voteAverage", "durationTime", "voteCount"]


def drop_digests(raw_movie: DataFrame) -> tuple[list[str], list[str]]:
    """The drops in order, and for each a digest of its films and of all drops before it.

    Delivered text is hashed as it is, in one scan without a shuffle of rows.
    """
    prints = partition_fingerprints(raw_movie, "file_date", _DELIVERED)
    drops, digests, so_far = sorted(prints), [], ""
    for drop in drops:
        so_far = hashlib.sha256(f"{so_far}|{drop}|{prints[drop]}".encode()).hexdigest()
        digests.append(so_far)
    return drops, digests


def _state(columns: list[str] = FILM_COLUMNS) -> Column:
    return F.struct(*[F.col(c) for c in columns if c != "movie_id"])


def changed_films(silver_movie: DataFrame, versions: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """The films that each of ``versions`` changed, with ``_closes`` where that ends an older row.

    ``versions`` has ``file_date, from_version, from_ts`` and ``before`` each
    film's row ahead of them.  One pass gives all versions: a film changes where
    its values differ from those it had before, whichever version that was.
    """
    films = silver_movie.select(*FILM_COLUMNS, "file_date").where(F.col("movie_id").isNotNull())
    columns = [*FILM_COLUMNS, "from_version", "from_ts"]
    pending = films.join(F.broadcast(versions), "file_date").select(*columns)
    delivered = latest_per_key(pending, ["movie_id", "from_version"], order="from_ts").withColumn("_new", F.lit(True))
    if before is not None:
        known = before.select(*columns).join(delivered.select("movie_id"), "movie_id", "left_semi")
        delivered = delivered.unionByName(known.withColumn("_new", F.lit(False)))
    by_film = Window.partitionBy("movie_id").orderBy("from_version")
    compared = delivered.withColumn("_previous", F.lag(_state()).over(by_film)).withColumn("_closes", F.col("_previous").isNotNull())
    return compared.where(F.col("_new") & ~(F.col("_closes") & F.col("_previous").eqNullSafe(_state()))).select(*columns, "_closes")


class FilmHistory:
    """The stored film history of one lake."""

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark, self.lake, self.path = spark, lake, lake.history("movie")
        self._read()

    def _read(self) -> None:
        stored = read_table(self.spark, self.path, STORED_SCHEMA)
        lines = stored.where(F.col("movie_id").isNull()).select("version", "from_version", "from_ts", "drops").collect()
        # A partition that holds lines of older versions has taken in all partitions before it.
        self.oldest = max((r.version for r in lines if r.from_version < r.version), default=0)
        self._partitions = {r.version for r in lines}
        self._lines = {r.from_version: r for r in lines if r.version >= self.oldest}
        self._stored = stored.where(F.col("version") >= F.lit(self.oldest))
        self._films = self._stored.where(F.col("movie_id").isNotNull())

    def update(self, raw_movie: DataFrame) -> "FilmHistory":
        """Apply the drops that are new or were corrected since their versions were stored, and all after them.

        If a corrected drop is older than what expiry left, the history is built
        anew and is whole again.
        """
        drops, digests = drop_digests(raw_movie)
        kept = next((v for v, d in enumerate(digests) if v + 1 not in self._lines or self._lines[v + 1].drops != d), len(digests))
        surplus = [v for v in self._partitions if v > len(drops)]
        if kept < len(drops) or surplus:
            self._apply(silver_rows(raw_movie, "movie"), drops, digests, kept if kept >= self.oldest else 0)
            self._clear(surplus)
            self._read()
        return self

    def _apply(self, silver_movie: DataFrame, drops: list[str], digests: list[str], kept: int) -> None:
        pending = [(d, v, digests[v - 1]) for v, d in enumerate(drops, start=1) if v > kept]
        if not pending:
            return
        versions = self.spark.createDataFrame(pending, "file_date string, from_version int, drops string").withColumn("from_ts", F.to_timestamp("file_date"))
        rows = only_drops(silver_movie, [d for d, _, _ in pending])
        films = materialize(changed_films(rows, versions.drop("drops"), self._latest(kept) if kept else None), self.lake.scratch("changed_films"))
        counts = films.groupBy("from_version").agg(F.count(F.lit(1)).alias("rows_opened"), F.count_if("_closes").alias("rows_closed"))
        lines = versions.drop("file_date").join(counts, "from_version", "left").fillna(0, ["rows_opened", "rows_closed"])
        self._write(films.drop("_closes").unionByName(lines, allowMissingColumns=True).withColumn("version", F.col("from_version")))

    def _write(self, rows: DataFrame) -> None:
        columns = [part.split()[0] for part in STORED_SCHEMA.split(", ")]
        replace_partitions(rows.select(*columns).hint("rebalance", "version"), self.path, "version")

    def _clear(self, partitions: list[int]) -> None:
        if partitions:
            empty_partitions(self._stored, self.path, "version", partitions)

    def _latest(self, version: int) -> DataFrame:
        """Each film's row as of ``version``; later partitions are not read."""
        rows = self._films.where((F.col("version") <= F.lit(version)) & (F.col("from_version") <= F.lit(version)))
        return latest_per_key(rows.select(*FILM_COLUMNS, "from_version", "from_ts"), ["movie_id"], order="from_version")

    def rows(self) -> DataFrame:
        """All rows with their validity; a row ends where the film's next one starts."""
        by_film = Window.partitionBy("movie_id").orderBy("from_version")
        ends = F.lead("from_version").over(by_film)
        return self._films.select(
            *FILM_COLUMNS, "from_version", ends.alias("to_version"), "from_ts", F.lead("from_ts").over(by_film).alias("to_ts"),
            F.lit(OPERATION).alias("opened_by"), F.when(ends.isNotNull(), F.lit(OPERATION)).alias("closed_by"),
        )

    def as_of_version(self, version: int) -> DataFrame:
        """The film table at ``version``; one older than the retained history is refused."""
        if version < self.oldest:
            raise hist.RetentionError(f"version {version} is older than the retained history (from {self.oldest})")
        return self._latest(version).select(*FILM_COLUMNS)

    def as_of_timestamp(self, instant: datetime) -> DataFrame:
        """The film table at ``instant``; a version that starts right then counts."""
        return self.as_of_version(max((v for v, r in self._lines.items() if r.from_ts <= self._instant(instant)), default=0))

    def _instant(self, instant: datetime) -> datetime:
        """``instant``, meant in the session's time zone, as ``collect`` gives timestamps."""
        return self.spark.range(1).select(hist.moment(instant)).first()[0]

    def summary(self) -> DataFrame:
        """One row per version that changed a row, expired versions included."""
        lines = self._stored.where(F.col("movie_id").isNull() & (F.col("rows_opened") + F.col("rows_closed") > 0))
        return lines.select(F.col("from_version").alias("version"), F.col("from_ts").alias("ts"), F.lit(OPERATION).alias("operation"), "rows_opened", "rows_closed")

    def expire(self, cutoff: datetime) -> "FilmHistory":
        """Discard rows superseded at or before ``cutoff`` by folding the partitions up to then into one.

        The folded partition is complete before the older ones are emptied, and
        from then on they are not read, so a stop in between loses nothing.
        """
        limit = self._instant(cutoff)
        last = max((v for v, r in self._lines.items() if r.from_ts <= limit), default=0)
        if last > max(self.oldest, 1):
            lines = self._stored.where(F.col("movie_id").isNull() & (F.col("version") <= last))
            folded = self._latest(last).unionByName(lines.drop("version"), allowMissingColumns=True).withColumn("version", F.lit(last))
            self._write(materialize(folded, self.lake.scratch("folded_films")))
        self._clear([v for v in self._partitions if v < max(last, self.oldest)] if last > 1 else [])
        self._read()
        return self


def seed_history(films: DataFrame, ts: datetime) -> DataFrame:
    """Version 0 of a history over the current film table."""
    return hist.seed(films.select(*FILM_COLUMNS), ts)


# ---- jobs over raw tables ---------------------------------------------------

AS_OF_VERSION = 5


def run_history_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start tracking the current film table as version 0, stamped with the latest drop's time."""
    drops = drop_dates(spark, source_dir)
    history = seed_history(latest_films(spark, source_dir), drop_time(drops[-1]))
    path = Lake.for_job(spark, source_dir, "history_seed").history("movie")
    overwrite_table(history, path)
    return spark.read.parquet(path).select(*OUTPUT)


def _shared_history(spark: SparkSession, source_dir: str) -> FilmHistory:
    """The one history that all reading jobs share, up to date."""
    return FilmHistory(spark, Lake.for_job(spark, source_dir, "film_versions")).update(read_raw(spark, source_dir, "movie"))


def run_film_history_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film table's row history, one version per drop."""
    return _shared_history(spark, source_dir).rows().select(*OUTPUT)


def run_history_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per version of the film history."""
    return _shared_history(spark, source_dir).summary()


def run_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film table at version 5."""
    return _shared_history(spark, source_dir).as_of_version(AS_OF_VERSION)


def run_as_of_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film table at noon three days after the fifth drop."""
    drops = drop_dates(spark, source_dir)
    instant = drop_time(drops[min(AS_OF_VERSION, len(drops)) - 1]) + timedelta(days=3, hours=12)
    return _shared_history(spark, source_dir).as_of_timestamp(instant)


def run_history_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expire rows superseded a week or more before the latest drop, in a history of this job's own."""
    history = FilmHistory(spark, Lake.for_job(spark, source_dir, "expired_versions")).update(read_raw(spark, source_dir, "movie"))
    cutoff = drop_time(drop_dates(spark, source_dir)[-1]) - RETENTION
    return history.expire(cutoff).rows().select(*OUTPUT)


# ---- reference SQL ----------------------------------------------------------

_DROPS = """drops AS (SELECT file_date, CAST(row_number() OVER (ORDER BY file_date) AS INTEGER) AS version,
  CAST(CAST(file_date AS DATE) AS TIMESTAMP) AS ts FROM (SELECT DISTINCT file_date FROM raw_movie))"""
_STATE_COLS = ", ".join(FILM_COLUMNS)
_DELIVERIES = f"""deliv AS (
  SELECT s.{_STATE_COLS.replace(', ', ', s.')}, d.version, d.ts FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id, file_date ORDER BY {sql.TIE_BREAK}) AS rn
    FROM silver_movie WHERE movie_id IS NOT NULL) s
  JOIN drops d USING (file_date) WHERE rn = 1)"""
_CHANGES = f"""chg AS (
  SELECT * FROM (
    SELECT *, lag(struct_pack({_STATE_COLS.replace('movie_id, ', '')})) OVER (PARTITION BY movie_id ORDER BY version)
      AS prev FROM deliv)
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack({_STATE_COLS.replace('movie_id, ', '')}))"""
_HISTORY = f"""hist AS (
  SELECT {_STATE_COLS}, version AS from_version,
    lead(version) OVER (PARTITION BY movie_id ORDER BY version) AS to_version,
    ts AS from_ts, lead(ts) OVER (PARTITION BY movie_id ORDER BY version) AS to_ts
  FROM chg)"""
_HIST_CTES = (sql.SILVER_MOVIE_CTE, _DROPS, _DELIVERIES, _CHANGES, _HISTORY)

FILM_HISTORY_BUILD_SQL = sql.with_ctes(*_HIST_CTES) + "SELECT * FROM hist"
HISTORY_SUMMARY_SQL = sql.with_ctes(*_HIST_CTES) + """SELECT version, ts, 'MERGE' AS operation,
  CAST(sum(o) AS BIGINT) AS rows_opened, CAST(sum(c) AS BIGINT) AS rows_closed FROM (
  SELECT from_version AS version, from_ts AS ts, 1 AS o, 0 AS c FROM hist
  UNION ALL SELECT to_version, to_ts, 0, 1 FROM hist WHERE to_version IS NOT NULL)
GROUP BY version, ts"""
AS_OF_VERSION_SQL = sql.with_ctes(*_HIST_CTES) + f"""SELECT {_STATE_COLS} FROM hist
WHERE from_version <= {AS_OF_VERSION} AND (to_version IS NULL OR {AS_OF_VERSION} < to_version)"""
AS_OF_TIMESTAMP_SQL = sql.with_ctes(*_HIST_CTES) + f"""SELECT {_STATE_COLS} FROM hist
WHERE from_ts <= (SELECT ts + INTERVAL 84 HOUR FROM drops WHERE version = {AS_OF_VERSION})
  AND (to_ts IS NULL OR (SELECT ts + INTERVAL 84 HOUR FROM drops WHERE version = {AS_OF_VERSION}) < to_ts)"""
HISTORY_EXPIRE_SQL = sql.with_ctes(*_HIST_CTES) + """SELECT * FROM hist
WHERE to_ts IS NULL OR to_ts > (SELECT max(ts) - INTERVAL 7 DAY FROM drops)"""
HISTORY_SEED_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE) + f"""SELECT {_STATE_COLS},
  0 AS from_version, CAST(NULL AS INTEGER) AS to_version,
  (SELECT CAST(CAST(max(file_date) AS DATE) AS TIMESTAMP) FROM raw_movie) AS from_ts,
  CAST(NULL AS TIMESTAMP) AS to_ts
FROM latest_films"""
