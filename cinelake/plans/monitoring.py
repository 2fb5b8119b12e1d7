"""Load monitoring and data quality over the raw deliveries.

These jobs answer questions about the feeds themselves: which drops arrived,
how many rows (and distinct rows) each drop holds, which rows were delivered
twice, which links point at ids no feed delivers, which film rows carry
values that do not convert, how many credits each drop delivered per film,
which companies changed name between drops, and approximate distinct counts
for dashboards.
Every count is an aggregate combined on each task before its shuffle;
orphan checks aggregate links per id before joining, so a hot id (the
catch-all performer holds a tenth of all credits) is one row per drop by the
time it reaches the join.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.config import Lake, source_tag
from cinelake.operators.dimensions import name_changes, resolve_names
from cinelake.functions.parse import fails_parse, parse_date, parse_double, parse_int
from cinelake.plans import sql
from cinelake.plans.silver import latest_films, silver_from_raw
from cinelake.sinks.tables import overwrite_table
from cinelake.sources.feeds import BRIDGES, FEEDS, MOVIE, RAW_TABLES
from cinelake.sources.raw import raw_table_path, read_raw, read_raw_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- raw feeds as external tables ------------------------------------------


def register_external_tables(spark: SparkSession, source_dir: str, database: str) -> dict[str, str]:
    """Declare each raw feed as an external table over its files, without copying them.

    Returns raw table name -> qualified catalog name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = {}
    for feed in FEEDS.values():
        qualified = f"{database}.{feed.raw_table}"
        if spark.catalog.tableExists(qualified):
            spark.catalog.refreshTable(qualified)
        else:
            spark.catalog.createTable(
                qualified, path=raw_table_path(source_dir, feed.raw_table), source="parquet",
                schema=T.StructType.fromDDL(feed.raw_schema),
            )
        names[feed.raw_table] = qualified
    return names


def bronze_database(source_dir: str) -> str:
    return "bronze_" + re.sub(r"[^A-Za-z0-9]", "_", source_tag(source_dir)).lower()


def feed_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Delivered rows and distinct whole rows per feed and drop."""
    parts = []
    for name, df in tables.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            copies.groupBy("file_date")
            .agg(F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
            .select(F.lit(name).alias("feed"), "file_date", "rows", "distinct_rows")
        )
    return _union(parts)


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole rows delivered more than once in one drop, with their count (NULL equals NULL)."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(name).alias("feed"), "file_date", F.col(first).cast("bigint").alias("first_id"), "copies")
        )
    return _union(parts)


def drop_dates(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([df.select(F.lit(n).alias("feed"), "file_date").distinct() for n, df in tables.items()])


def orphan_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Link rows whose film or other id is NULL or delivered by no feed row of any drop."""
    films = tables["raw_movie"].select(F.col("movieId").alias("id")).where(F.col("id").isNotNull()).distinct()
    parts = []
    for bridge, (other, dim_table, dim_id) in BRIDGES.items():
        links = tables[bridge]
        known = tables[dim_table].select(F.col(dim_id).alias("id")).where(F.col("id").isNotNull()).distinct()
        for problem, col, ids in (("film", "movieId", films), ("dimension", other, known)):
            per_id = links.groupBy("file_date", F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
            orphans = per_id.join(ids.withColumn("_known", F.lit(True)), "id", "left").where(F.col("_known").isNull())
            parts.append(
                orphans.groupBy("file_date").agg(F.sum("n").cast("bigint").alias("links"))
                .select(F.lit(bridge).alias("bridge"), "file_date", F.lit(problem).alias("problem"), "links")
            )
    return _union(parts)


# ---- film feed validation ---------------------------------------------------

CHECKED_FIELDS = {
    "budget": parse_double, "popularity": parse_double, "revenue": parse_double, "voteAverage": parse_double,
    "yearReleaseDate": parse_int, "durationTime": parse_int, "voteCount": parse_int, "releaseDate": parse_date,
}


def film_failures(raw_movie: DataFrame) -> DataFrame:
    """Raw film rows plus ``failed``: names of fields whose non-empty text does not convert, sorted."""
    checks = {name: fails_parse(name, parse(name)) for name, parse in CHECKED_FIELDS.items()}
    checks["movieId"] = F.col("movieId").isNull()
    failed = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in sorted(checks)]))
    return raw_movie.withColumn("failed", failed)


def quarantine_films(raw_movie: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing film rows, whole, to a quarantine table; return the passing rows unchanged."""
    checked = film_failures(raw_movie)
    overwrite_table(checked.where(F.size("failed") > 0), quarantine_path, "file_date")
    return checked.where(F.size("failed") == 0).drop("failed")


# ---- approximate monitoring -------------------------------------------------

RELATIVE_SD = 0.01


def approx_distinct_per_drop(movie: DataFrame, cast: DataFrame, company_links: DataFrame) -> DataFrame:
    """Approximate distinct films, people and companies referenced per film drop (HyperLogLog++)."""
    films = movie.groupBy("file_date").agg(F.approx_count_distinct("movieId", RELATIVE_SD).alias("films"))
    people = cast.groupBy("file_date").agg(F.approx_count_distinct("personId", RELATIVE_SD).alias("people"))
    companies = company_links.groupBy("file_date").agg(
        F.approx_count_distinct("companyId", RELATIVE_SD).alias("companies"))
    return (
        films.join(people, "file_date", "left").join(companies, "file_date", "left")
        .select("file_date", "films", F.coalesce("people", F.lit(0)).alias("people"),
                F.coalesce("companies", F.lit(0)).alias("companies"))
    )


QUANTILE_ACCURACY = 10_000


def approx_budget_quantiles(films: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of positive budgets per release year."""
    rows = films.where(F.col("year_release_date").isNotNull() & (F.col("budget") > 0))
    q = F.percentile_approx("budget", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("year_release_date").agg(F.count(F.lit(1)).alias("films"), q.alias("q")).select(
        "year_release_date", "films", F.col("q")[0].alias("p50_budget"), F.col("q")[1].alias("p90_budget")
    )


# ---- jobs over raw tables ---------------------------------------------------


def _external(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = register_external_tables(spark, source_dir, bronze_database(source_dir))
    return {raw: spark.table(q) for raw, q in names.items()}


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_raw_table(spark, source_dir, t) for t in RAW_TABLES}


def run_feed_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct rows per feed and drop, read through external tables over the raw files."""
    return feed_row_counts(_external(spark, source_dir))


def run_duplicate_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rows(_raw(spark, source_dir))


def run_drop_dates_present(spark: SparkSession, source_dir: str) -> DataFrame:
    return drop_dates(_raw(spark, source_dir))


def run_bridge_orphan_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_links(_raw(spark, source_dir))


def run_validate_movie_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine failing film rows and list them with their failed fields."""
    lake = Lake.for_job(spark, source_dir, "validate_movie_feed")
    path = lake.path("quarantine", "movie")
    quarantine_films(read_raw(spark, source_dir, MOVIE), path)
    stored = spark.read.schema(film_failures(read_raw(spark, source_dir, MOVIE)).schema).parquet(path)
    return stored.select(F.col("movieId").alias("movie_id"), "file_date", "failed")


def run_approx_distinct_films_per_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _raw(spark, source_dir)
    return approx_distinct_per_drop(t["raw_movie"], t["raw_movie_cast"], t["raw_movie_company"])


def run_approx_budget_quantiles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_budget_quantiles(latest_films(spark, source_dir))


# ---- credit deliveries and renames -------------------------------------------


#: Credits that one task gathers.
CREDITS_AT_ONCE = 500_000


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over more tasks the more rows there are.

    Credits are so short that one split of their file holds tens of millions;
    the distinct values that a task has to remember are those of its share.
    """
    width = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(width, rows.count() // CREDITS_AT_ONCE), *keys)


def _count_credits(cast: DataFrame, group: list[str], other: str) -> DataFrame:
    """Per ``group``: ``credits``, the distinct pairs of ``other`` and character, and ``others``, the distinct known ``other``.

    Rows are dealt by ``group`` and ``other`` together, so a group of any size
    is spread, and each task's counts add up.
    """
    pairs = _spread(cast.select(*group, other, "character_name"), *group, other).distinct()
    each = pairs.groupBy(*group, other).agg(F.count(F.lit(1)).alias("credits"))
    return each.groupBy(*group).agg(F.sum("credits").alias("credits"), F.count(other).alias("others"))


def credits_per_film(movies: DataFrame, cast: DataFrame) -> DataFrame:
    """Credits each drop delivered per film, including films a drop delivered without any.

    ``movie_id, file_date, credits, people, in_film_feed``.  A credit is a
    distinct (performer, character) pair on a film in one drop, NULLs equal;
    ``people`` counts the distinct known performers.  A film the drop's film
    feed delivered with no credit counts 0; credits for a film the drop's
    film feed did not deliver (or with no film id) keep ``in_film_feed``
    false.  Credits are counted per film and drop before the join, so the
    catch-all performer never forms a hot key and both join sides arrive
    clustered on (film, drop): the full join adds no shuffle of its own.
    """
    counted = _count_credits(cast, ["movie_id", "file_date"], "person_id").withColumnRenamed("others", "people")
    films = (
        movies.where(F.col("movie_id").isNotNull()).select("movie_id", "file_date").distinct()
        .withColumn("in_film_feed", F.lit(True))
    )
    joined = films.join(counted, ["movie_id", "file_date"], "full")
    return joined.select(
        "movie_id", "file_date",
        F.coalesce("credits", F.lit(0)).cast("bigint").alias("credits"),
        F.coalesce("people", F.lit(0)).cast("bigint").alias("people"),
        F.coalesce("in_film_feed", F.lit(False)).alias("in_film_feed"),
    )


def run_cast_size_per_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits per film and drop, with the films delivered without credits, to spot incomplete cast deliveries."""
    # Only the film ids and drops are needed: read them straight from the raw
    # table, so their distinct is the one shuffle on (film, drop) the join reuses.
    films = read_raw(spark, source_dir, MOVIE).select(F.col("movieId").alias("movie_id"), "file_date")
    return credits_per_film(films, silver_from_raw(spark, source_dir, "movie_cast"))


def credits_by_person(cast: DataFrame, people: DataFrame) -> DataFrame:
    """Credit volume per performer over all drops, with the performer's latest name.

    ``person_id, name, credits, films, drops``: distinct (film, character)
    credits, distinct films and distinct drops that credited the performer;
    credits with no performer id form one row of their own.  Credits are
    counted per performer and film first, and drops per performer and drop, so
    the catch-all performer (a tenth of all credits) never lands whole in one
    task.  The counts and the resolved names are both grouped by performer,
    so the join reuses that partitioning.
    """
    credits = _count_credits(cast, ["person_id"], "movie_id").withColumn("drops", F.lit(0))
    drops = _spread(cast.select("person_id", "file_date"), "person_id", "file_date").distinct()
    drops = drops.select("person_id", F.lit(0), F.lit(0), F.col("file_date").isNotNull().cast("int"))
    counted = credits.union(drops).groupBy("person_id").agg(
        F.sum("credits").alias("credits"), F.sum("others").alias("films"), F.sum("drops").alias("drops"))
    names = resolve_names(people, "person_id", "name").select("person_id", "name")
    return counted.join(names, "person_id", "left").select("person_id", "name", "credits", "films", "drops")


def run_credits_per_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films and credits per performer across all drops, to watch credit volume per person."""
    return credits_by_person(silver_from_raw(spark, source_dir, "movie_cast"),
                             silver_from_raw(spark, source_dir, "person"))


def run_company_renames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose name changed between the drops that delivered them, with old and new name."""
    companies = silver_from_raw(spark, source_dir, "production_company")
    return name_changes(companies, "company_id", "company_name")


# ---- reference SQL ----------------------------------------------------------

FEED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, file_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY file_date"""
    for t in RAW_TABLES
)


def _first_col(t: str) -> str:
    return next(f for f in FEEDS.values() if f.raw_table == t).raw_schema.split(" ", 1)[0]


DUPLICATE_FEED_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, file_date, CAST({_first_col(t)} AS BIGINT) AS first_id, CAST(n AS BIGINT) AS copies
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) WHERE n > 1"""
    for t in RAW_TABLES
)
DROP_DATES_PRESENT_SQL = " UNION ALL ".join(f"SELECT DISTINCT '{t}' AS feed, file_date FROM {t}" for t in RAW_TABLES)
BRIDGE_ORPHAN_LINKS_SQL = " UNION ALL ".join(
    f"""SELECT '{b}' AS bridge, file_date, '{p}' AS problem, CAST(count(*) AS BIGINT) AS links FROM {b}
WHERE {c} IS NULL OR {c} NOT IN (SELECT {i} FROM {d} WHERE {i} IS NOT NULL) GROUP BY file_date"""
    for b, (other, dt, di) in BRIDGES.items()
    for p, c, d, i in (("film", "movieId", "raw_movie", "movieId"), ("dimension", other, dt, di))
)


def _fail_sql(name: str, parser) -> str:
    return f"({name} IS NOT NULL AND {name} <> '' AND ({parser(name)}) IS NULL)"


_FAILS = {n: _fail_sql(n, {"budget": sql.parse_double_sql, "popularity": sql.parse_double_sql,
                            "revenue": sql.parse_double_sql, "voteAverage": sql.parse_double_sql,
                            "yearReleaseDate": sql.parse_int_sql, "durationTime": sql.parse_int_sql,
                            "voteCount": sql.parse_int_sql, "releaseDate": sql.parse_date_sql}[n])
          for n in CHECKED_FIELDS}
_FAILS["movieId"] = "movieId IS NULL"
VALIDATE_MOVIE_FEED_SQL = """SELECT movie_id, file_date, failed FROM (
  SELECT movieId AS movie_id, file_date, list_filter([""" + ", ".join(
    f"CASE WHEN {_FAILS[n]} THEN '{n}' END" for n in sorted(_FAILS)
) + """], lambda x: x IS NOT NULL) AS failed FROM raw_movie) WHERE len(failed) > 0"""
CAST_SIZE_PER_FILM_SQL = """
WITH films AS (SELECT DISTINCT movieId AS movie_id, file_date FROM raw_movie WHERE movieId IS NOT NULL),
credits AS (
  SELECT movieId AS movie_id, file_date, count(DISTINCT (personId, characterName)) AS credits,
         count(DISTINCT personId) AS people
  FROM raw_movie_cast GROUP BY movieId, file_date)
SELECT coalesce(f.movie_id, c.movie_id) AS movie_id, coalesce(f.file_date, c.file_date) AS file_date,
       CAST(coalesce(c.credits, 0) AS BIGINT) AS credits, CAST(coalesce(c.people, 0) AS BIGINT) AS people,
       f.movie_id IS NOT NULL AS in_film_feed
FROM films f FULL JOIN credits c ON f.movie_id = c.movie_id AND f.file_date = c.file_date"""
COMPANY_RENAMES_SQL = """
WITH per_drop AS (
  SELECT companyId AS company_id, file_date, min(companyName) AS new_name
  FROM raw_production_company WHERE companyId IS NOT NULL GROUP BY companyId, file_date),
paired AS (
  SELECT company_id, lag(file_date) OVER w AS previous_drop, file_date, lag(new_name) OVER w AS old_name, new_name
  FROM per_drop WINDOW w AS (PARTITION BY company_id ORDER BY file_date))
SELECT * FROM paired WHERE previous_drop IS NOT NULL AND old_name IS DISTINCT FROM new_name"""
CREDITS_PER_PERSON_SQL = """
WITH counted AS (
  SELECT personId AS person_id, count(DISTINCT (movieId, characterName)) AS credits,
         count(DISTINCT movieId) AS films, count(DISTINCT file_date) AS drops
  FROM raw_movie_cast GROUP BY personId),
person AS (SELECT personId, personName.forename || ' ' || personName.surname AS name, file_date FROM raw_person),
""" + sql.resolved_cte("names", "person", "personId", "name", "person_id", "name") + """
SELECT c.person_id, n.name, c.credits, c.films, c.drops FROM counted c LEFT JOIN names n ON c.person_id = n.person_id"""
