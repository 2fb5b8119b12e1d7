"""Who played what: films with their performers and characters, and films under several ids.

The filmography is a gold mart over all drops.  Credits are made distinct
before they meet films and people, so a credit delivered in every weekly drop
is joined once.  The joins are plain: the catch-all performer is a hot key,
which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import Lake
from cinelake.functions.parse import parse_date
from cinelake.operators.changes import delete_where
from cinelake.operators.dedupe import latest_per_key
from cinelake.plans import sql
from cinelake.plans.ingest import refuse_conflicts
from cinelake.plans.marts import SilverReader, raw_silver
from cinelake.plans.silver import film_latest_state
from cinelake.sinks.tables import discard, materialize, overwrite_table, read_table
from cinelake.sources.feeds import MOVIE, PERSON
from cinelake.sources.raw import read_raw

FILMOGRAPHY_TABLE = "results_filmography"
FILMOGRAPHY_SCHEMA = (
    "movie_id BIGINT, title STRING, year_release_date INT, person_id BIGINT, person_name STRING, character_name STRING"
)


def filmography(silver: SilverReader) -> DataFrame:
    """One row per distinct credit whose film and performer are known, with their latest title and name."""
    films = film_latest_state(silver("movie")).select("movie_id", "title", "year_release_date")
    people = latest_per_key(silver("person").where(F.col("person_id").isNotNull()), ["person_id"], order="file_date")
    known = F.col("movie_id").isNotNull() & F.col("person_id").isNotNull()
    credits = silver("movie_cast").where(known).select("movie_id", "person_id", "character_name").distinct()
    named = credits.join(people.select("person_id", F.col("name").alias("person_name")), "person_id")
    return named.join(films, "movie_id").select(
        "movie_id", "title", "year_release_date", "person_id", "person_name", "character_name")


def rebuild_filmography(spark: SparkSession, silver: SilverReader, lake: Lake) -> DataFrame:
    """Replace the stored filmography and return its rows.

    Fails before anything is written if a drop holds two different rows for
    one film or one person.
    """
    refuse_conflicts(silver("movie"), MOVIE)
    refuse_conflicts(silver("person"), PERSON)
    path = lake.gold(FILMOGRAPHY_TABLE)
    rows = filmography(silver)
    if read_table(spark, path, FILMOGRAPHY_SCHEMA).inputFiles():
        # The old rows stay until the new ones are complete.
        scratch = lake.scratch(FILMOGRAPHY_TABLE)
        overwrite_table(materialize(rows, scratch), path)
        discard(spark, scratch)  # people may have to be erased later
    else:
        overwrite_table(rows, path)
    return read_table(spark, path, FILMOGRAPHY_SCHEMA)


def erase_from_filmography(spark: SparkSession, lake: Lake, doomed: Column) -> None:
    """Remove the stored rows of some people; the other rows do not depend on them."""
    path = lake.gold(FILMOGRAPHY_TABLE)
    stored = read_table(spark, path, FILMOGRAPHY_SCHEMA)
    if stored.where(doomed).isEmpty():
        return
    scratch = lake.scratch(FILMOGRAPHY_TABLE)
    overwrite_table(materialize(delete_where(stored, doomed), scratch), path)
    discard(spark, scratch)


def films_under_several_ids(raw_movie: DataFrame) -> DataFrame:
    """``title_key, release_date, movie_ids``: titles and dates that more than one film id has.

    Titles are compared in lower case with white space evened out.  Each id is
    kept once per title and date before the ids are gathered, so weekly
    repeats of a film add nothing to a group.
    """
    title = F.trim(F.regexp_replace(F.lower("title"), r"\s+", " "))
    films = raw_movie.select(title.alias("title_key"), parse_date("releaseDate").alias("release_date"), F.col("movieId").alias("id"))
    usable = films.where("id IS NOT NULL AND title_key != '' AND release_date IS NOT NULL")
    ids = usable.groupBy("title_key", "release_date").agg(F.array_sort(F.collect_set("id")).alias("movie_ids"))
    return ids.where(F.size("movie_ids") > 1)


# ---- jobs over raw tables ---------------------------------------------------


def run_filmography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every film's performers and characters over all drops, stored as a gold table and read back."""
    lake = Lake.for_job(spark, source_dir, "mart_filmography")
    return rebuild_filmography(spark, raw_silver(spark, source_dir), lake)


def run_films_under_several_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films that seem to be delivered under more than one id and so count twice in money reports."""
    return films_under_several_ids(read_raw(spark, source_dir, MOVIE))


# ---- reference SQL ----------------------------------------------------------

FILMOGRAPHY_SQL = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE).rstrip() + """, people AS (
  SELECT personId AS person_id, max(file_date) AS last FROM raw_person WHERE personId IS NOT NULL GROUP BY personId),
names AS (
  SELECT DISTINCT p.person_id, r.personName.forename || ' ' || r.personName.surname AS person_name
  FROM people p JOIN raw_person r ON r.personId = p.person_id AND r.file_date = p.last),
credits AS (SELECT DISTINCT movieId AS movie_id, personId AS person_id, characterName AS character_name FROM raw_movie_cast)
SELECT f.movie_id, f.title, f.year_release_date, n.person_id, n.person_name, c.character_name
FROM credits c JOIN latest_films f ON c.movie_id = f.movie_id JOIN names n ON c.person_id = n.person_id"""

FILMS_UNDER_SEVERAL_IDS_SQL = f"""SELECT title_key, release_date, list_sort(list(DISTINCT movieId)) AS movie_ids FROM (
  SELECT trim(regexp_replace(lower(title), '\\s+', ' ', 'g')) AS title_key, {sql.parse_date_sql('releaseDate')} AS release_date, movieId
  FROM raw_movie WHERE movieId IS NOT NULL)
WHERE title_key <> '' AND release_date IS NOT NULL GROUP BY ALL HAVING count(DISTINCT movieId) > 1"""
