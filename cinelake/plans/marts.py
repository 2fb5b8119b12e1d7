"""Gold marts.

Four dated marts are built for one drop from that drop's silver partitions,
with dimensions resolved as of the drop, and stored partitioned by
``create_date`` (the drop) with only that partition replaced.  The finance
table joins every film's current state with all its country and company
links and is rebuilt in full.

Plan shape: each link table is joined with its (counted, then broadcast)
dimension first, so names are attached without shuffling the links; the
films and the named links then meet in joins on ``movie_id``, where every
input is shuffled once and the fan-out (film x language x genre, or film x
country x company) is produced after the shuffle, never sent through one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.config import Lake
from cinelake.operators.dimensions import name_intervals, names_per_drop, resolve_names
from cinelake.plans import sql
from cinelake.plans.silver import film_latest_state, last_drop, silver_from_raw
from cinelake.sinks.tables import empty_partitions, materialize, overwrite_table, read_table, replace_partitions
from cinelake.sources.feeds import FEEDS, silver_schema

SilverReader = Callable[[str], DataFrame]

GENRE_LANGUAGE_TABLE = "results_movie_genre_language"
COUNTRY_COMPANY_TABLE = "result_country_prod_company"
GENRE_RANKING_TABLE = "results_group_movie_genre"
COUNTRY_RANKING_TABLE = "results_group_movie_country"
FINANCE_TABLE = "results_movie"

DATED_MARTS = (GENRE_LANGUAGE_TABLE, COUNTRY_COMPANY_TABLE, GENRE_RANKING_TABLE, COUNTRY_RANKING_TABLE)

# Stored schemas; reading with them keeps ``create_date`` a string rather than
# a type guessed from partition folder names.
GOLD_SCHEMAS = {
    GENRE_LANGUAGE_TABLE: (
        "title STRING, duration_time INT, release_date DATE, vote_average DOUBLE, language_name STRING, "
        "genre_name STRING, create_date STRING"),
    COUNTRY_COMPANY_TABLE: (
        "title STRING, budget DOUBLE, revenue DOUBLE, duration_time INT, release_date DATE, "
        "country_name STRING, company_name STRING, create_date STRING"),
    GENRE_RANKING_TABLE: (
        "year_release_date INT, genre_name STRING, total_budget DOUBLE, total_revenue DOUBLE, "
        "dense_rank INT, create_date STRING"),
    COUNTRY_RANKING_TABLE: (
        "year_release_date INT, country_name STRING, total_budget DOUBLE, total_revenue DOUBLE, "
        "dense_rank INT, create_date STRING"),
    FINANCE_TABLE: (
        "year_release_date INT, country_name STRING, company_name STRING, budget DOUBLE, revenue DOUBLE"),
}


def gold_columns(table: str) -> list[str]:
    """Column names of a gold table, in stored order."""
    return [part.split()[0] for part in GOLD_SCHEMAS[table].split(",")]


def raw_silver(spark: SparkSession, source_dir: str) -> SilverReader:
    """Silver tables derived from raw tables inside the query plan."""
    return lambda feed: silver_from_raw(spark, source_dir, feed)


def lake_silver(spark: SparkSession, lake: Lake) -> SilverReader:
    """Silver tables as stored in a lake."""
    return lambda feed: read_table(spark, lake.silver(feed), silver_schema(FEEDS[feed]))


Drops = str | Sequence[str]


def _drops(df: DataFrame, drops: Drops) -> DataFrame:
    """Rows of the given drop(s); one drop is an equality the scan can prune on."""
    if isinstance(drops, str):
        return df.where(F.col("file_date") == F.lit(drops))
    return df.where(F.col("file_date").isin(list(drops)))


def _as_of_links(links: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``movie_id, file_date, name`` per link row, the id resolved as of the link's own drop.

    ``names`` are validity intervals (:func:`name_intervals`), counted and then
    broadcast, so the links are never shuffled for the lookup.
    """
    dim = names.select(id_col, name_col, "valid_from", "valid_to")
    in_range = (F.col("valid_from") <= F.col("file_date")) & (
        F.col("valid_to").isNull() | (F.col("file_date") < F.col("valid_to")))
    return (
        links.select("movie_id", "file_date", id_col)
        .join(dim, id_col)
        .where(in_range)
        .select("movie_id", "file_date", name_col)
    )


def _same_drop_links(links: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``movie_id, file_date, name`` per link row, named from the link's own drop only."""
    dim = names.select(id_col, "file_date", name_col)
    return links.select("movie_id", "file_date", id_col).join(dim, [id_col, "file_date"]).select(
        "movie_id", "file_date", name_col)


def _films(silver: SilverReader, drops: Drops, min_year: int, cols: list[str]) -> DataFrame:
    films = _drops(silver("movie"), drops).where(F.col("year_release_date") >= F.lit(min_year))
    return films.select("movie_id", "file_date", *cols)


def _dim(silver: SilverReader, feed: str) -> DataFrame:
    id_col, name_col = FEEDS[feed].business_columns
    return name_intervals(silver(feed), id_col, name_col)


def movie_genre_language(silver: SilverReader, drops: Drops, min_year: int = 2000) -> DataFrame:
    """Each film of the drop(s) released from ``min_year`` on, with each language link and genre link."""
    films = _films(silver, drops, min_year, ["title", "duration_time", "release_date", "vote_average"])
    lang_links = _as_of_links(_drops(silver("movie_language"), drops), _dim(silver, "language"),
                              "language_id", "language_name")
    genre_links = _as_of_links(_drops(silver("movie_genre"), drops), _dim(silver, "genre"), "genre_id", "genre_name")
    key = ["movie_id", "file_date"]
    return films.join(lang_links, key).join(genre_links, key).select(
        "title", "duration_time", "release_date", "vote_average", "language_name", "genre_name",
        F.col("file_date").alias("create_date"),
    )


def country_company(silver: SilverReader, drops: Drops, min_year: int = 2010) -> DataFrame:
    """Each film of the drop(s) released from ``min_year`` on, with each country link and company link.

    Company names come from each drop's own company snapshot only.
    """
    films = _films(silver, drops, min_year, ["title", "budget", "revenue", "duration_time", "release_date"])
    country_links = _as_of_links(_drops(silver("production_country"), drops), _dim(silver, "country"),
                                 "country_id", "country_name")
    companies = names_per_drop(_drops(silver("production_company"), drops), "company_id", "company_name")
    company_links = _same_drop_links(_drops(silver("movie_company"), drops), companies, "company_id", "company_name")
    key = ["movie_id", "file_date"]
    return films.join(country_links, key).join(company_links, key).select(
        "title", "budget", "revenue", "duration_time", "release_date", "country_name", "company_name",
        F.col("file_date").alias("create_date"),
    )


def yearly_ranking(
    silver: SilverReader, drops: Drops, bridge: str, dimension: str, min_year: int = 2015
) -> DataFrame:
    """Budget and revenue per drop, release year and dimension name, dense-ranked within the year.

    Totals skip NULLs; the rank orders by total budget then total revenue,
    both descending with NULL totals last.  The window runs over the
    aggregated rows, whose number is bounded by drops x years x names.
    """
    id_col, name_col = FEEDS[dimension].business_columns
    films = _films(silver, drops, min_year, ["year_release_date", "budget", "revenue"])
    links = _as_of_links(_drops(silver(bridge), drops), _dim(silver, dimension), id_col, name_col)
    totals = (
        films.join(links, ["movie_id", "file_date"])
        .groupBy("file_date", "year_release_date", name_col)
        .agg(F.sum("budget").alias("total_budget"), F.sum("revenue").alias("total_revenue"))
    )
    w = Window.partitionBy("file_date", "year_release_date").orderBy(
        F.desc_nulls_last("total_budget"), F.desc_nulls_last("total_revenue")
    )
    return totals.select(
        "year_release_date", name_col, "total_budget", "total_revenue",
        F.dense_rank().over(w).cast("int").alias("dense_rank"),
        F.col("file_date").alias("create_date"),
    )


def genre_ranking(silver: SilverReader, drops: Drops, min_year: int = 2015) -> DataFrame:
    return yearly_ranking(silver, drops, "movie_genre", "genre", min_year)


def country_ranking(silver: SilverReader, drops: Drops, min_year: int = 2015) -> DataFrame:
    return yearly_ranking(silver, drops, "production_country", "country", min_year)


def _named_links(links: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``movie_id, name`` per link row whose id resolves; repeats of a link stay."""
    dim = names.select(id_col, name_col)
    return links.select("movie_id", id_col).join(dim, id_col).select("movie_id", name_col)


def _distinct_links(links: DataFrame, id_col: str) -> DataFrame:
    """Distinct non-NULL (movie_id, id) pairs over all drops, clustered by ``movie_id``."""
    pairs = links.select("movie_id", id_col).where(F.col("movie_id").isNotNull() & F.col(id_col).isNotNull())
    return pairs.repartition("movie_id").dropDuplicates()


def movie_finance(silver: SilverReader) -> DataFrame:
    """Every film's current state with each of its country pairs and company pairs.

    A film with 2 countries and 3 companies gives 6 rows; budget and revenue
    repeat on each (rows, not films, are what the finance reports sum).
    Names are those of each id's latest drop.
    """
    films = film_latest_state(silver("movie")).select("movie_id", "year_release_date", "budget", "revenue")
    countries = resolve_names(silver("country"), "country_id", "country_name")
    companies = resolve_names(silver("production_company"), "company_id", "company_name")
    country_links = _named_links(
        _distinct_links(silver("production_country"), "country_id"), countries, "country_id", "country_name"
    )
    company_links = _named_links(
        _distinct_links(silver("movie_company"), "company_id"), companies, "company_id", "company_name"
    )
    return films.join(country_links, "movie_id").join(company_links, "movie_id").select(
        "year_release_date", "country_name", "company_name", "budget", "revenue"
    )


DATED_BUILDERS = {
    GENRE_LANGUAGE_TABLE: movie_genre_language,
    COUNTRY_COMPANY_TABLE: country_company,
    GENRE_RANKING_TABLE: genre_ranking,
    COUNTRY_RANKING_TABLE: country_ranking,
}


def write_dated_mart(df: DataFrame, lake: Lake, table: str, drops: list[str]) -> None:
    """Replace the mart's partitions of ``drops``; one without rows in ``df`` becomes empty."""
    path = lake.gold(table)
    dates = lambda rows: {r[0] for r in rows.select("create_date").distinct().collect()}
    stored = dates(read_dated_mart(df.sparkSession, lake, table).where(F.col("create_date").isin(drops)))
    if stored:
        df = materialize(df, lake.scratch(table))
        empty_partitions(df, path, "create_date", sorted(stored - dates(df)))
    replace_partitions(df, path, "create_date")


def read_dated_mart(spark: SparkSession, lake: Lake, table: str, drop: str | None = None) -> DataFrame:
    df = read_table(spark, lake.gold(table), GOLD_SCHEMAS[table])
    return df if drop is None else df.where(F.col("create_date") == F.lit(drop))


def build_dated_mart(spark: SparkSession, silver: SilverReader, lake: Lake, table: str, drop: str) -> DataFrame:
    """Build one dated mart for a drop, replace its partition and return the stored rows."""
    write_dated_mart(DATED_BUILDERS[table](silver, drop), lake, table, [drop])
    return read_dated_mart(spark, lake, table, drop)


def rebuild_finance(spark: SparkSession, silver: SilverReader, lake: Lake) -> DataFrame:
    """Rebuild the finance table in full and return its stored rows.

    The new rows are complete in a folder of their own before the old ones are
    replaced, so a build that fails leaves the table as it was.
    """
    overwrite_table(materialize(movie_finance(silver), lake.scratch(FINANCE_TABLE)), lake.gold(FINANCE_TABLE))
    return read_table(spark, lake.gold(FINANCE_TABLE), GOLD_SCHEMAS[FINANCE_TABLE])


# ---- jobs over raw tables: (spark, source folder) -> DataFrame -------------


def _run_dated(spark: SparkSession, source_dir: str, table: str, job: str) -> DataFrame:
    drop = last_drop(spark, source_dir)
    lake = Lake.for_job(spark, source_dir, job)
    return build_dated_mart(spark, raw_silver(spark, source_dir), lake, table, drop)


def run_movie_genre_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold films x languages x genres for the latest drop, stored and read back."""
    return _run_dated(spark, source_dir, GENRE_LANGUAGE_TABLE, "mart_movie_genre_language")


def run_country_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold films x countries x companies for the latest drop, stored and read back."""
    return _run_dated(spark, source_dir, COUNTRY_COMPANY_TABLE, "mart_country_company")


def run_genre_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ranked genre totals per year for the latest drop, stored and read back."""
    return _run_dated(spark, source_dir, GENRE_RANKING_TABLE, "mart_genre_ranking")


def run_country_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold ranked country totals per year for the latest drop, stored and read back."""
    return _run_dated(spark, source_dir, COUNTRY_RANKING_TABLE, "mart_country_ranking")


def run_movie_finance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The finance table over all drops, rebuilt in full and read back."""
    lake = Lake.for_job(spark, source_dir, "mart_movie_finance")
    return rebuild_finance(spark, raw_silver(spark, source_dir), lake)


# ---- reference SQL ----------------------------------------------------------

_D = sql.LAST_DROP


def _silver_link_cte(name: str, raw: str, id_col: str, out_id: str, distinct: bool = False) -> str:
    return f"""{name} AS (
  SELECT {'DISTINCT' if distinct else ''} movieId AS movie_id, {id_col} AS {out_id}, file_date FROM {raw}
)"""


MOVIE_GENRE_LANGUAGE_SQL = sql.with_ctes(
    sql.SILVER_MOVIE_CTE,
    sql.resolved_cte("lang", "raw_language", "languageId", "languageName", "language_id", "language_name", as_of=_D),
    sql.resolved_cte("genre", "raw_genre", "genreId", "genreName", "genre_id", "genre_name", as_of=_D),
    _silver_link_cte("ml", "raw_movie_language", "languageId", "language_id"),
    _silver_link_cte("mg", "raw_movie_genre", "genreId", "genre_id", distinct=True),
) + f"""SELECT m.title, m.duration_time, m.release_date, m.vote_average, l.language_name, g.genre_name,
       {_D} AS create_date
FROM silver_movie m
JOIN ml ON ml.movie_id = m.movie_id AND ml.file_date = {_D}
JOIN lang l ON l.language_id = ml.language_id
JOIN mg ON mg.movie_id = m.movie_id AND mg.file_date = {_D}
JOIN genre g ON g.genre_id = mg.genre_id
WHERE m.file_date = {_D} AND m.year_release_date >= 2000"""

COUNTRY_COMPANY_SQL = sql.with_ctes(
    sql.SILVER_MOVIE_CTE,
    sql.resolved_cte("ctry", "raw_country", "countryId", "countryName", "country_id", "country_name", as_of=_D),
    sql.resolved_cte("comp", "raw_production_company", "companyId", "companyName", "company_id", "company_name",
                     exact=_D),
    _silver_link_cte("pc", "raw_production_country", "countryId", "country_id"),
    _silver_link_cte("mc", "raw_movie_company", "companyId", "company_id"),
) + f"""SELECT m.title, m.budget, m.revenue, m.duration_time, m.release_date, c.country_name, k.company_name,
       {_D} AS create_date
FROM silver_movie m
JOIN pc ON pc.movie_id = m.movie_id AND pc.file_date = {_D}
JOIN ctry c ON c.country_id = pc.country_id
JOIN mc ON mc.movie_id = m.movie_id AND mc.file_date = {_D}
JOIN comp k ON k.company_id = mc.company_id
WHERE m.file_date = {_D} AND m.year_release_date >= 2010"""


def _ranking_sql(link_cte: str, dim_cte: str, id_col: str, name_col: str) -> str:
    return sql.with_ctes(sql.SILVER_MOVIE_CTE, dim_cte, link_cte) + f"""SELECT
  m.year_release_date, d.{name_col},
  sum(m.budget) AS total_budget, sum(m.revenue) AS total_revenue,
  CAST(dense_rank() OVER (PARTITION BY m.year_release_date
                          ORDER BY sum(m.budget) DESC NULLS LAST, sum(m.revenue) DESC NULLS LAST) AS INTEGER)
    AS dense_rank,
  {_D} AS create_date
FROM silver_movie m
JOIN lk ON lk.movie_id = m.movie_id AND lk.file_date = {_D}
JOIN dim d ON d.{id_col} = lk.{id_col}
WHERE m.file_date = {_D} AND m.year_release_date >= 2015
GROUP BY m.year_release_date, d.{name_col}"""


GENRE_RANKING_SQL = _ranking_sql(
    _silver_link_cte("lk", "raw_movie_genre", "genreId", "genre_id", distinct=True),
    sql.resolved_cte("dim", "raw_genre", "genreId", "genreName", "genre_id", "genre_name", as_of=_D),
    "genre_id", "genre_name",
)

COUNTRY_RANKING_SQL = _ranking_sql(
    _silver_link_cte("lk", "raw_production_country", "countryId", "country_id"),
    sql.resolved_cte("dim", "raw_country", "countryId", "countryName", "country_id", "country_name", as_of=_D),
    "country_id", "country_name",
)

FINANCE_CTES = (
    sql.SILVER_MOVIE_CTE,
    sql.LATEST_FILMS_CTE,
    sql.resolved_cte("ctry", "raw_country", "countryId", "countryName", "country_id", "country_name"),
    sql.resolved_cte("comp", "raw_production_company", "companyId", "companyName", "company_id", "company_name"),
    """pc AS (SELECT DISTINCT movieId AS movie_id, countryId AS country_id FROM raw_production_country
         WHERE movieId IS NOT NULL AND countryId IS NOT NULL)""",
    """mc AS (SELECT DISTINCT movieId AS movie_id, companyId AS company_id FROM raw_movie_company
         WHERE movieId IS NOT NULL AND companyId IS NOT NULL)""",
    """finance AS (
  SELECT f.year_release_date, c.country_name, k.company_name, f.budget, f.revenue
  FROM latest_films f
  JOIN pc ON pc.movie_id = f.movie_id JOIN ctry c ON c.country_id = pc.country_id
  JOIN mc ON mc.movie_id = f.movie_id JOIN comp k ON k.company_id = mc.company_id
)""",
)

MOVIE_FINANCE_SQL = sql.with_ctes(*FINANCE_CTES) + "SELECT * FROM finance"
