"""Row-change jobs on copies of the film table.

A working copy of the catalogue (id, title, year, release date, running
time) is stored partitioned by release year; updates and deletes rewrite it
in place, merges maintain a target with creation and update dates as a row
history (each merge a version), and inserts append to declared tables.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import Lake
from cinelake.operators import changes as ops
from cinelake.operators import history as hist
from cinelake.plans import sql
from cinelake.plans.marts import MOVIE_GENRE_LANGUAGE_SQL as movie_genre_language_sql
from cinelake.plans.marts import movie_genre_language, raw_silver
from cinelake.plans.silver import FILM_COLUMNS, film_latest_state, last_drop, latest_films, silver_from_raw
from cinelake.sinks.tables import delete_stored_rows, materialize, overwrite_table, read_table, update_stored_rows

COPY_COLUMNS = ["movie_id", "title", "year_release_date", "release_date", "duration_time"]
COPY_SCHEMA = (
    "movie_id BIGINT, title STRING, year_release_date INT, release_date DATE, duration_time INT"
)
MERGE_TARGET_SCHEMA = (
    "movie_id BIGINT, title STRING, year_release_date INT, release_date DATE, duration_time INT, "
    "create_date DATE, update_date DATE"
)


def film_copy(films: DataFrame) -> DataFrame:
    return films.select(*COPY_COLUMNS)


# ---- update / delete --------------------------------------------------------

DURATION_UPDATES = ((2012, 60), (2013, 100))
DELETED_YEARS = (2014, 2015)


def duration_updates(updates=DURATION_UPDATES) -> list:
    return [(F.col("year_release_date") == F.lit(y), {"duration_time": F.lit(m)}) for y, m in updates]


def _stored_copy(spark: SparkSession, source_dir: str, job: str) -> str:
    """Write the working copy, partitioned by release year, and return its path."""
    path = Lake.for_job(spark, source_dir, job).path("work", "film_copy")
    overwrite_table(film_copy(latest_films(spark, source_dir)), path, "year_release_date")
    return path


def run_update_durations_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set running times of 2012 and 2013 films on a stored copy; other years' files stay as they are."""
    path = _stored_copy(spark, source_dir, "update_durations_by_year")
    update_stored_rows(spark, path, COPY_SCHEMA, "year_release_date", duration_updates())
    return read_table(spark, path, COPY_SCHEMA).select(*COPY_COLUMNS)


def run_delete_films_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete 2014 and 2015 films from a stored copy; other years' files stay as they are."""
    path = _stored_copy(spark, source_dir, "delete_films_by_year")
    delete_stored_rows(spark, path, COPY_SCHEMA, "year_release_date", F.col("year_release_date").isin(list(DELETED_YEARS)))
    return read_table(spark, path, COPY_SCHEMA).select(*COPY_COLUMNS)


# ---- merges -----------------------------------------------------------------

MERGE_DATES = (date(2024, 12, 16), date(2024, 12, 23), date(2024, 12, 30))


def merge_sources(films: DataFrame) -> list[DataFrame]:
    """The three overlapping merge sources: before 2000 as is; 1998-2005 and 1983-1998/2006-2010 upper-cased."""
    y = F.col("year_release_date")
    base = film_copy(films)
    upper = base.withColumn("title", F.upper("title"))
    return [
        base.where(y < 2000),
        upper.where(y.between(1998, 2005)),
        upper.where(y.between(1983, 1998) | y.between(2006, 2010)),
    ]


def merge_with_dates(target: DataFrame, source: DataFrame, day: date) -> DataFrame:
    """Merge a film source into the dated target on ``movie_id``."""
    when = F.lit(day).cast("date")
    matched = {c: F.col(f"s.{c}") for c in COPY_COLUMNS}
    matched["update_date"] = when
    inserted = {c: F.col(f"s.{c}") for c in COPY_COLUMNS}
    inserted["create_date"] = when
    return ops.merge(target, source, ["movie_id"], when_matched=matched, when_not_matched=inserted)


def _at(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def merge_scenario(spark: SparkSession, films: DataFrame, work_dir: str, dates=MERGE_DATES) -> DataFrame:
    """History of the dated target after the three merges (versions 1-3) from an empty table.

    Each merge reads the target's previous version from the history and the
    new history is written under ``work_dir``, so no merge recomputes the
    ones before it.
    """
    history = hist.empty_history(spark.createDataFrame([], MERGE_TARGET_SCHEMA))
    films = materialize(film_copy(films), f"{work_dir}/films")
    for version, (source, day) in enumerate(zip(merge_sources(films), dates), start=1):
        target = merge_with_dates(hist.as_of_version(history, version - 1), source, day)
        history = materialize(hist.commit(history, target, ["movie_id"], version, _at(day), "MERGE"),
                              f"{work_dir}/history/version={version}")
    return history


def restore_scenario(spark: SparkSession, films: DataFrame, work_dir: str, deleted_year: int = 2004,
                     dates=MERGE_DATES) -> DataFrame:
    """Versions 4 (delete a year's films) and 5 (restore the deleted keys from version 3)."""
    history = merge_scenario(spark, films, work_dir, dates)
    v3 = hist.as_of_version(history, 3)
    v4 = ops.delete_where(v3, F.col("year_release_date") == F.lit(deleted_year))
    history = materialize(hist.commit(history, v4, ["movie_id"], 4, _at(dates[-1]) + timedelta(days=1), "DELETE"),
                          f"{work_dir}/history/version=4")
    v5 = ops.insert_missing(hist.as_of_version(history, 4), hist.as_of_version(history, 3), ["movie_id"])
    return materialize(hist.commit(history, v5, ["movie_id"], 5, _at(dates[-1]) + timedelta(days=2), "MERGE"),
                       f"{work_dir}/history/version=5")


def _stored_history(lake: Lake, history: DataFrame) -> DataFrame:
    overwrite_table(history, lake.history("merge_target"))
    return history.sparkSession.read.parquet(lake.history("merge_target"))


def run_movie_merge_scenario(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dated target after three overlapping merges, each recorded as a version."""
    lake = Lake.for_job(spark, source_dir, "movie_merge_scenario")
    history = merge_scenario(spark, latest_films(spark, source_dir), lake.scratch("merges"))
    return hist.as_of_version(_stored_history(lake, history), 3)


def run_restore_deleted_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete 2004 films from the merge target, then restore them from version 3."""
    lake = Lake.for_job(spark, source_dir, "restore_deleted_rows")
    history = restore_scenario(spark, latest_films(spark, source_dir), lake.scratch("merges"))
    return hist.as_of_version(_stored_history(lake, history), 5)


def run_merge_insert_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films before 2000, plus 1998-2005 films (upper-cased) whose id is not yet present."""
    pre2000, mid, _ = merge_sources(latest_films(spark, source_dir))
    return ops.insert_missing(pre2000, mid, ["movie_id"])


# ---- inserts ----------------------------------------------------------------

INSERT_TARGET_DDL = (
    "title STRING, duration_time INT, release_date DATE, vote_average FLOAT, language_name STRING, "
    "genre_name STRING, create_date TIMESTAMP"
)


def insert_select(spark: SparkSession, rows: DataFrame, table: str, path: str) -> DataFrame:
    """Declare a Parquet table at ``path`` and append ``rows`` to it by position.

    Values are converted to the declared types on store; repeats are kept and
    inserting twice doubles every row.
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({INSERT_TARGET_DDL}) USING parquet LOCATION '{path}'")
    try:
        rows.write.insertInto(table)
        return spark.read.schema(INSERT_TARGET_DDL).parquet(path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def drama_rows(spark: SparkSession, source_dir: str, drop: str) -> DataFrame:
    mart = movie_genre_language(raw_silver(spark, source_dir), drop)
    return mart.where(F.col("genre_name") == F.lit("Drama")).select(
        "title", "duration_time", "release_date", F.col("vote_average").cast("float"),
        "language_name", "genre_name", F.to_timestamp(F.col("create_date"), "yyyy-MM-dd").alias("create_date"),
    )


def run_insert_select_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the latest drop's Drama rows of the genre-language mart into a declared table."""
    lake = Lake.for_job(spark, source_dir, "insert_select_films")
    path = lake.scratch("insert_target")
    name = "insert_target_" + path.rsplit("-", 1)[-1]
    return insert_select(spark, drama_rows(spark, source_dir, last_drop(spark, source_dir)), name, path)


def wanted_keys(films: DataFrame, year: int = 2010) -> DataFrame:
    """A caller's key list built from the catalogue: the year's film ids, each listed twice,
    and as many ids that no film has."""
    ids = films.where(F.col("year_release_date") == F.lit(year)).select("movie_id")
    unknown = ids.select((F.col("movie_id") + F.lit(10**15)).alias("movie_id"))
    return ids.unionByName(ids).unionByName(unknown)


def run_insert_films_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append to an empty target, in one pass, the films whose ids are in a key list."""
    films = latest_films(spark, source_dir)
    lake = Lake.for_job(spark, source_dir, "insert_films_by_keys")
    path = lake.scratch("film_target")
    ops.rows_with_keys(film_copy(films), wanted_keys(films), "movie_id").write.mode("append").parquet(path)
    return read_table(spark, path, COPY_SCHEMA)


# ---- changes between drops --------------------------------------------------

COMPARED = sorted(c for c in FILM_COLUMNS if c != "movie_id")


def changes_in_drop(silver_movie: DataFrame, drop: str) -> DataFrame:
    """Films a drop added or changed against the catalogue before it.

    Only films delivered in the drop can change, so the earlier state is
    computed for those films only (a semi join) before the comparison.
    """
    films = silver_movie.where(F.col("movie_id").isNotNull())
    delivered = film_latest_state(films.where(F.col("file_date") == F.lit(drop))).select(*FILM_COLUMNS)
    earlier = films.where(F.col("file_date") < F.lit(drop)).join(
        delivered.select("movie_id"), "movie_id", "left_semi")
    before = film_latest_state(earlier).select(*FILM_COLUMNS)
    a, b = delivered.alias("a"), before.alias("b")
    j = a.join(b, F.col("a.movie_id") == F.col("b.movie_id"), "left")
    is_new = F.col("b.movie_id").isNull()
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in COMPARED
    ]))
    out = j.select(
        F.col("a.movie_id").alias("movie_id"),
        F.when(is_new, F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(diffs).alias("changed"),
    )
    return out.where((F.col("change") == "insert") | (F.size("changed") > 0))


def run_movie_changes_between_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films the latest drop added or changed."""
    return changes_in_drop(silver_from_raw(spark, source_dir, "movie"), last_drop(spark, source_dir))


# ---- reference SQL ----------------------------------------------------------

_LATEST = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE)
_COPY = "SELECT movie_id, title, year_release_date, release_date, duration_time FROM latest_films"

UPDATE_DURATIONS_BY_YEAR_SQL = _LATEST + """SELECT movie_id, title, year_release_date, release_date,
  CASE WHEN year_release_date = 2012 THEN 60 WHEN year_release_date = 2013 THEN 100 ELSE duration_time END
    AS duration_time
FROM latest_films"""
DELETE_FILMS_BY_YEAR_SQL = _LATEST + _COPY + " WHERE year_release_date IS NULL OR year_release_date NOT IN (2014, 2015)"

_SOURCES = """s1 AS (SELECT movie_id, title, year_release_date, release_date, duration_time FROM latest_films
               WHERE year_release_date < 2000),
s2 AS (SELECT movie_id, upper(title) AS title, year_release_date, release_date, duration_time FROM latest_films
       WHERE year_release_date BETWEEN 1998 AND 2005),
s3 AS (SELECT movie_id, upper(title) AS title, year_release_date, release_date, duration_time FROM latest_films
       WHERE year_release_date BETWEEN 1983 AND 1998 OR year_release_date BETWEEN 2006 AND 2010),
tagged AS (SELECT *, 1 AS k FROM s1 UNION ALL SELECT *, 2 FROM s2 UNION ALL SELECT *, 3 FROM s3),
ranked AS (SELECT *, min(k) OVER (PARTITION BY movie_id) AS first_k, max(k) OVER (PARTITION BY movie_id) AS last_k
           FROM tagged),
final AS (SELECT movie_id, title, year_release_date, release_date, duration_time,
  CASE first_k WHEN 1 THEN DATE '2024-12-16' WHEN 2 THEN DATE '2024-12-23' ELSE DATE '2024-12-30' END
    AS create_date,
  CASE WHEN last_k = first_k THEN NULL WHEN last_k = 2 THEN DATE '2024-12-23' ELSE DATE '2024-12-30' END
    AS update_date
  FROM ranked WHERE k = last_k)"""

MOVIE_MERGE_SCENARIO_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE, _SOURCES) + "SELECT * FROM final"
RESTORE_DELETED_ROWS_SQL = MOVIE_MERGE_SCENARIO_SQL
MERGE_INSERT_ONLY_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE, _SOURCES) + """SELECT * FROM s1
UNION ALL SELECT * FROM s2 WHERE movie_id NOT IN (SELECT movie_id FROM s1)"""

INSERT_SELECT_FILMS_SQL = f"""SELECT title, duration_time, release_date, CAST(vote_average AS FLOAT) AS vote_average,
  language_name, genre_name, CAST(CAST(create_date AS DATE) AS TIMESTAMP) AS create_date
FROM ({movie_genre_language_sql}) WHERE genre_name = 'Drama'"""

INSERT_FILMS_BY_KEYS_SQL = _LATEST + _COPY + """ WHERE movie_id IN (
  SELECT movie_id FROM latest_films WHERE year_release_date = 2010)"""

MOVIE_CHANGES_BETWEEN_DROPS_SQL = sql.with_ctes(
    sql.SILVER_MOVIE_CTE,
    f"""a AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {sql.TIE_BREAK}) AS rn
  FROM silver_movie WHERE file_date = {sql.LAST_DROP} AND movie_id IS NOT NULL) WHERE rn = 1)""",
    f"""b AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_date DESC, {sql.TIE_BREAK}) AS rn
  FROM silver_movie WHERE file_date < {sql.LAST_DROP} AND movie_id IS NOT NULL) WHERE rn = 1)""",
) + """, d AS (
  SELECT a.movie_id, b.movie_id IS NULL AS is_new,
    list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in COMPARED
) + """], lambda x: x IS NOT NULL) AS changed
  FROM a LEFT JOIN b ON a.movie_id = b.movie_id)
SELECT movie_id, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
  CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE changed END AS changed
FROM d WHERE is_new OR len(changed) > 0"""
