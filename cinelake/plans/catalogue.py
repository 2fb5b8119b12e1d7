"""Questions asked of the film catalogue's current state.

Every query here starts from :func:`cinelake.plans.silver.film_latest_state`
(one row per film, from the latest drop that delivered it) and is a short
DataFrame expression on top: filters that reach the Parquet scan, aggregates
combined map-side, ranks computed without holding a year in one task, and
joins with production countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.money import round_money
from cinelake.functions.text import name_token, title_label
from cinelake.operators.dimensions import resolve_names
from cinelake.operators.ranking import rank_within
from cinelake.plans import sql
from cinelake.plans.silver import last_drop, latest_films, silver_from_raw

FILM_SUMMARY = ["movie_id", "title", "year_release_date", "vote_average", "duration_time", "budget"]


def summary(films: DataFrame) -> DataFrame:
    return films.select(*FILM_SUMMARY)


# ---- filters ----------------------------------------------------------------


def films_of_year(films: DataFrame, year: int = 2007) -> DataFrame:
    return summary(films.where(F.col("year_release_date") == F.lit(year)))


def films_of_year_rated_above(films: DataFrame, year: int = 2007, rating: float = 7) -> DataFrame:
    return summary(films.where((F.col("year_release_date") == F.lit(year)) & (F.col("vote_average") > F.lit(rating))))


def films_year_between(films: DataFrame, first: int = 1998, last: int = 2005) -> DataFrame:
    return summary(films.where(F.col("year_release_date").between(first, last)))


def films_in_year_ranges(films: DataFrame, ranges=((1983, 1998), (2006, 2010))) -> DataFrame:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | F.col("year_release_date").between(lo, hi)
    return summary(films.where(cond))


def films_shorter_than(spark: SparkSession, films: DataFrame, minutes: int = 50,
                       view: str = "catalogue_films") -> DataFrame:
    """Films shorter than ``minutes``, asked through a named view with a bound parameter."""
    summary(films).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} WHERE duration_time < :minutes", args={"minutes": minutes})


# ---- aggregates -------------------------------------------------------------


def catalogue_totals(films: DataFrame) -> DataFrame:
    return films.agg(
        F.count(F.lit(1)).alias("films"),
        F.count("year_release_date").alias("films_with_year"),
        F.count_distinct("year_release_date").alias("distinct_years"),
        F.sum("budget").alias("total_budget"),
    )


def budget_of_year(films: DataFrame, year: int = 2016) -> DataFrame:
    return films.where(F.col("year_release_date") == F.lit(year)).agg(
        F.sum("budget").alias("total_budget"), F.count(F.lit(1)).alias("count_movie")
    )


def latest_release_date(films: DataFrame) -> DataFrame:
    return films.agg(F.max("release_date").alias("max_release_date"))


def yearly_budget_stats(films: DataFrame) -> DataFrame:
    return films.groupBy("year_release_date").agg(
        F.sum("budget").alias("total_budget"),
        F.avg("budget").alias("avg_budget"),
        F.max("budget").alias("max_budget"),
        F.min("budget").alias("min_budget"),
        F.count(F.lit(1)).alias("count_movies"),
    )


def busy_years(films: DataFrame, more_than: int = 220) -> DataFrame:
    return (
        films.groupBy("year_release_date")
        .agg(
            F.count(F.lit(1)).alias("count_movies"),
            F.sum("budget").alias("total_budget"),
            F.max("budget").alias("max_budget"),
            F.avg("budget").alias("avg_budget"),
        )
        .where(F.col("count_movies") > F.lit(more_than))
        .orderBy(F.desc("year_release_date"))
    )


MEASURES = ["budget", "revenue", "popularity", "vote_average", "duration_time", "vote_count", "year_release_date"]
STATISTICS = {
    "count": lambda c: F.count(c),
    "mean": lambda c: F.avg(c),
    "stddev": lambda c: F.stddev_samp(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def describe_measures(films: DataFrame, columns=MEASURES) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as long rows.

    One aggregation pass computes all statistics; ``stack`` turns its single
    row into one row per (column, statistic).
    """
    aggs = [
        build(c).cast("double").alias(f"{c}__{stat}") for c in columns for stat, build in STATISTICS.items()
    ]
    wide = films.agg(*aggs)
    pairs = ", ".join(f"'{c}', '{stat}', `{c}__{stat}`" for c in columns for stat in STATISTICS)
    return wide.select(
        F.expr(f"stack({len(columns) * len(STATISTICS)}, {pairs})").alias("column_name", "statistic", "value")
    )


# ---- ranks ------------------------------------------------------------------


def budget_rank_in_year(films: DataFrame) -> DataFrame:
    dated = films.where(F.col("year_release_date").isNotNull()).select(
        "movie_id", "title", "year_release_date", "budget"
    )
    ranked = rank_within(dated, ["year_release_date"], "budget", descending=True,
                         rank_as="rank", dense_rank_as="dense_rank")
    return ranked.select("movie_id", "title", "year_release_date", "budget", "rank", "dense_rank")


def release_order_in_year(films: DataFrame) -> DataFrame:
    dated = films.where(F.col("year_release_date").isNotNull()).select(
        "movie_id", "title", "year_release_date", "release_date"
    )
    ranked = rank_within(dated, ["year_release_date"], "release_date", nulls_first=True, rank_as="release_rank")
    return ranked.select("movie_id", "title", "year_release_date", "release_date", "release_rank")


# ---- derived columns --------------------------------------------------------


def labels_and_dates(films: DataFrame) -> DataFrame:
    return films.select(
        "movie_id",
        title_label("title", "release_date").alias("label"),
        F.upper("title").alias("title_upper"),
        F.date_format("release_date", "dd-MM-yyyy").alias("release_ddmmyyyy"),
        F.date_add("release_date", 1).alias("next_day"),
        round_money("budget").alias("budget_2dp"),
    )


def person_name_tokens(person: DataFrame) -> DataFrame:
    return person.select(
        "person_id", "name",
        name_token("name", 0).alias("first_token"),
        name_token("name", 2).alias("third_token"),
    )


# ---- joins with production countries ---------------------------------------

JOIN_COLUMNS = ["movie_id", "title", "country_id", "country_name"]


def _year_films(films: DataFrame, year: int) -> DataFrame:
    return films.where(F.col("year_release_date") == F.lit(year)).select("movie_id", "title")


def country_links(production_country: DataFrame) -> DataFrame:
    """Distinct non-NULL (movie_id, country_id) pairs over all drops."""
    return (
        production_country.select("movie_id", "country_id")
        .where(F.col("movie_id").isNotNull() & F.col("country_id").isNotNull())
        .dropDuplicates()
    )


def _unlinked_countries(countries: DataFrame, links: DataFrame) -> DataFrame:
    """Countries no link row points at, as rows with NULL film columns.

    The links are reduced to their distinct country ids first (combined on
    each task), so a country holding a third of all links is one row by the
    time it meets the dimension.
    """
    used = links.select("country_id").where(F.col("country_id").isNotNull()).distinct()
    return countries.select("country_id", "country_name").join(used, "country_id", "left_anti").select(
        F.lit(None).cast("bigint").alias("movie_id"), F.lit(None).cast("string").alias("title"),
        "country_id", "country_name")


def film_country(films: DataFrame, links: DataFrame, countries: DataFrame, how: str, year: int = 2007) -> DataFrame:
    """The year's films with their production countries, by join type.

    ``inner``, ``left``, ``right``, ``full``, ``semi`` and ``anti`` give the
    rows of the relational join of the same name across the two hops
    film -> link -> country; ``countries`` is the resolved country dimension.
    Every join with the dimension is a broadcast join.  The right and full
    forms keep unmatched countries through an anti join with the distinct
    linked ids, not an outer join on the country key: one country can hold a
    third of all links, and an outer join on that key would put them all in
    one task.
    """
    yf = _year_films(films, year)
    dim = countries.select("country_id", "country_name")
    if how == "inner":
        out = yf.join(links, "movie_id").join(dim, "country_id")
    elif how == "left":
        out = yf.join(links, "movie_id", "left").join(dim, "country_id", "left")
    elif how == "right":
        matched = yf.join(links, "movie_id").join(dim, "country_id")
        out = matched.unionByName(_unlinked_countries(countries, matched))
    elif how == "full":
        l = links.select(F.col("movie_id").alias("link_movie_id"), "country_id")
        paired = yf.join(l, yf.movie_id == l.link_movie_id, "full").select(
            "movie_id", "title", "country_id")
        named = paired.join(dim, "country_id", "left")
        out = named.unionByName(_unlinked_countries(countries, links))
    elif how == "semi":
        out = yf.join(links, "movie_id").join(dim, "country_id", "left_semi").withColumn(
            "country_name", F.lit(None).cast("string"))
    elif how == "anti":
        out = yf.join(links, "movie_id", "left").join(dim, "country_id", "left_anti").withColumn(
            "country_name", F.lit(None).cast("string"))
    else:
        raise ValueError(f"unknown join type {how!r}")
    return out.select(*JOIN_COLUMNS)


# ---- dimensions -------------------------------------------------------------

DIMENSIONS = {"genre": ("genre_id", "genre_name"), "language": ("language_id", "language_name"),
              "country": ("country_id", "country_name")}


def dimensions_as_of(silver_for, drop: str) -> DataFrame:
    """Genre, language and country ids each resolved to one name as of ``drop``."""
    parts = []
    for dim, (id_col, name_col) in DIMENSIONS.items():
        r = resolve_names(silver_for(dim), id_col, name_col, as_of=drop)
        parts.append(r.select(F.lit(dim).alias("dimension"), F.col(id_col).alias("id"),
                              F.col(name_col).alias("name"), "file_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- jobs over raw tables ---------------------------------------------------


def run_film_latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every film's current state and how many drops delivered it."""
    return latest_films(spark, source_dir)


def run_films_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return films_of_year(latest_films(spark, source_dir))


def run_films_of_year_rated_above(spark: SparkSession, source_dir: str) -> DataFrame:
    return films_of_year_rated_above(latest_films(spark, source_dir))


def run_films_year_between(spark: SparkSession, source_dir: str) -> DataFrame:
    return films_year_between(latest_films(spark, source_dir))


def run_films_in_two_year_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    return films_in_year_ranges(latest_films(spark, source_dir))


def run_films_shorter_than(spark: SparkSession, source_dir: str) -> DataFrame:
    return films_shorter_than(spark, latest_films(spark, source_dir))


def run_catalogue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue_totals(latest_films(spark, source_dir))


def run_budget_of_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return budget_of_year(latest_films(spark, source_dir))


def run_latest_release_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_release_date(latest_films(spark, source_dir))


def run_yearly_budget_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return yearly_budget_stats(latest_films(spark, source_dir))


def run_busy_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return busy_years(latest_films(spark, source_dir))


def run_describe_film_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_measures(latest_films(spark, source_dir))


def run_budget_rank_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return budget_rank_in_year(latest_films(spark, source_dir))


def run_release_order_in_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return release_order_in_year(latest_films(spark, source_dir))


def run_film_labels_and_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return labels_and_dates(latest_films(spark, source_dir))


def run_person_name_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_name_tokens(silver_from_raw(spark, source_dir, "person"))


def _run_film_country(spark: SparkSession, source_dir: str, how: str) -> DataFrame:
    films = latest_films(spark, source_dir)
    links = country_links(silver_from_raw(spark, source_dir, "production_country"))
    countries = resolve_names(silver_from_raw(spark, source_dir, "country"), "country_id", "country_name",
                              as_of=last_drop(spark, source_dir))
    return film_country(films, links, countries, how)


def run_film_country_inner(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "inner")


def run_film_country_left(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "left")


def run_film_country_right(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "right")


def run_film_country_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "full")


def run_film_country_semi(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "semi")


def run_film_country_anti(spark: SparkSession, source_dir: str) -> DataFrame:
    return _run_film_country(spark, source_dir, "anti")


def run_dimension_as_of_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension names as of the latest drop."""
    return dimensions_as_of(lambda f: silver_from_raw(spark, source_dir, f), last_drop(spark, source_dir))


# ---- reference SQL ----------------------------------------------------------

_LATEST = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE)
_SUMMARY = "SELECT movie_id, title, year_release_date, vote_average, duration_time, budget FROM latest_films"

FILM_LATEST_STATE_SQL = _LATEST + "SELECT * FROM latest_films"
FILMS_OF_YEAR_SQL = _LATEST + _SUMMARY + " WHERE year_release_date = 2007"
FILMS_OF_YEAR_RATED_ABOVE_SQL = _LATEST + _SUMMARY + " WHERE year_release_date = 2007 AND vote_average > 7"
FILMS_YEAR_BETWEEN_SQL = _LATEST + _SUMMARY + " WHERE year_release_date BETWEEN 1998 AND 2005"
FILMS_IN_TWO_YEAR_RANGES_SQL = _LATEST + _SUMMARY + (
    " WHERE year_release_date BETWEEN 1983 AND 1998 OR year_release_date BETWEEN 2006 AND 2010")
FILMS_SHORTER_THAN_SQL = _LATEST + _SUMMARY + " WHERE duration_time < 50"
CATALOGUE_TOTALS_SQL = _LATEST + """SELECT count(*) AS films, count(year_release_date) AS films_with_year,
  count(DISTINCT year_release_date) AS distinct_years, sum(budget) AS total_budget FROM latest_films"""
BUDGET_OF_YEAR_SQL = _LATEST + """SELECT sum(budget) AS total_budget, count(*) AS count_movie
FROM latest_films WHERE year_release_date = 2016"""
LATEST_RELEASE_DATE_SQL = _LATEST + "SELECT max(release_date) AS max_release_date FROM latest_films"
YEARLY_BUDGET_STATS_SQL = _LATEST + """SELECT year_release_date, sum(budget) AS total_budget,
  avg(budget) AS avg_budget, max(budget) AS max_budget, min(budget) AS min_budget, count(*) AS count_movies
FROM latest_films GROUP BY year_release_date"""
BUSY_YEARS_SQL = _LATEST + """SELECT year_release_date, count(*) AS count_movies, sum(budget) AS total_budget,
  max(budget) AS max_budget, avg(budget) AS avg_budget
FROM latest_films GROUP BY year_release_date HAVING count(*) > 220 ORDER BY year_release_date DESC"""
DESCRIBE_FILM_MEASURES_SQL = _LATEST + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, s.statistic, s.value FROM (
  SELECT unnest([
    {{'statistic': 'count', 'value': CAST(count({c}) AS DOUBLE)}},
    {{'statistic': 'mean', 'value': CAST(avg({c}) AS DOUBLE)}},
    {{'statistic': 'stddev', 'value': CAST(stddev_samp({c}) AS DOUBLE)}},
    {{'statistic': 'min', 'value': CAST(min({c}) AS DOUBLE)}},
    {{'statistic': 'max', 'value': CAST(max({c}) AS DOUBLE)}}], recursive := true)
  FROM latest_films) s"""
    for c in MEASURES
)
BUDGET_RANK_IN_YEAR_SQL = _LATEST + """SELECT movie_id, title, year_release_date, budget,
  CAST(rank() OVER (PARTITION BY year_release_date ORDER BY budget DESC NULLS LAST) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY year_release_date ORDER BY budget DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM latest_films WHERE year_release_date IS NOT NULL"""
RELEASE_ORDER_IN_YEAR_SQL = _LATEST + """SELECT movie_id, title, year_release_date, release_date,
  CAST(rank() OVER (PARTITION BY year_release_date ORDER BY release_date ASC NULLS FIRST) AS INTEGER)
    AS release_rank
FROM latest_films WHERE year_release_date IS NOT NULL"""
FILM_LABELS_AND_DATES_SQL = _LATEST + """SELECT movie_id,
  title || '-' || strftime(release_date, '%Y-%m-%d') AS label,
  upper(title) AS title_upper,
  strftime(release_date, '%d-%m-%Y') AS release_ddmmyyyy,
  CAST(release_date + INTERVAL 1 DAY AS DATE) AS next_day,
  CAST(CAST(budget AS VARCHAR) AS DECIMAL(18,2)) AS budget_2dp
FROM latest_films"""
PERSON_NAME_TOKENS_SQL = """WITH person AS (
  SELECT personId AS person_id, personName.forename || ' ' || personName.surname AS name, file_date
  FROM (SELECT DISTINCT personId, personName, file_date FROM raw_person))
SELECT person_id, name, string_split(name, ' ')[1] AS first_token,
  CASE WHEN len(string_split(name, ' ')) >= 3 THEN string_split(name, ' ')[3] END AS third_token
FROM person"""

_COUNTRIES = sql.resolved_cte("countries", "raw_country", "countryId", "countryName", "country_id", "country_name",
                              as_of=sql.LAST_DROP)
_LINKS = """links AS (SELECT DISTINCT movieId AS movie_id, countryId AS country_id FROM raw_production_country
  WHERE movieId IS NOT NULL AND countryId IS NOT NULL)"""
_YEAR = "yf AS (SELECT movie_id, title FROM latest_films WHERE year_release_date = 2007)"
_JOINS = sql.with_ctes(sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE, _COUNTRIES, _LINKS, _YEAR)

FILM_COUNTRY_INNER_SQL = _JOINS + """SELECT yf.movie_id, yf.title, l.country_id, c.country_name
FROM yf JOIN links l ON l.movie_id = yf.movie_id JOIN countries c ON c.country_id = l.country_id"""
FILM_COUNTRY_LEFT_SQL = _JOINS + """SELECT yf.movie_id, yf.title, l.country_id, c.country_name
FROM yf LEFT JOIN links l ON l.movie_id = yf.movie_id LEFT JOIN countries c ON c.country_id = l.country_id"""
FILM_COUNTRY_RIGHT_SQL = _JOINS + """SELECT yf.movie_id, yf.title, c.country_id, c.country_name
FROM yf JOIN links l ON l.movie_id = yf.movie_id RIGHT JOIN countries c ON c.country_id = l.country_id"""
FILM_COUNTRY_FULL_SQL = _JOINS + """SELECT yf.movie_id, yf.title, coalesce(l.country_id, c.country_id) AS country_id,
  c.country_name
FROM yf FULL JOIN links l ON l.movie_id = yf.movie_id FULL JOIN countries c ON c.country_id = l.country_id"""
FILM_COUNTRY_SEMI_SQL = _JOINS + """SELECT yf.movie_id, yf.title, l.country_id, CAST(NULL AS VARCHAR) AS country_name
FROM yf JOIN links l ON l.movie_id = yf.movie_id
WHERE EXISTS (SELECT 1 FROM countries c WHERE c.country_id = l.country_id)"""
FILM_COUNTRY_ANTI_SQL = _JOINS + """SELECT yf.movie_id, yf.title, l.country_id, CAST(NULL AS VARCHAR) AS country_name
FROM yf LEFT JOIN links l ON l.movie_id = yf.movie_id
WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_id = l.country_id)"""

DIMENSION_AS_OF_DROP_SQL = sql.with_ctes(
    sql.resolved_cte("g", "raw_genre", "genreId", "genreName", "id", "name", as_of=sql.LAST_DROP),
    sql.resolved_cte("l", "raw_language", "languageId", "languageName", "id", "name", as_of=sql.LAST_DROP),
    sql.resolved_cte("c", "raw_country", "countryId", "countryName", "id", "name", as_of=sql.LAST_DROP),
) + """SELECT 'genre' AS dimension, id, name, file_date FROM g
UNION ALL SELECT 'language', id, name, file_date FROM l
UNION ALL SELECT 'country', id, name, file_date FROM c"""
