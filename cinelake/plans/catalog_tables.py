"""Tables that users select from by name.

Silver and gold tables are external: the catalog points at the lake's folders,
so what a later load writes there appears under the same name.  Extracts are
managed: the catalog owns their files, and they outlive what they came from.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.config import Lake, source_tag
from cinelake.plans import gold, ingest, marts, sql
from cinelake.plans.silver import drop_dates
from cinelake.sinks.tables import create_table_as_select, save_table
from cinelake.sources.feeds import FEEDS, silver_schema

SILVER_DATABASE, GOLD_DATABASE = "movie_silver", "movie_gold"


def register_tables(spark: SparkSession, lake: Lake) -> list[tuple[str, str]]:
    """Make every silver and gold table of ``lake`` selectable by name; returns ``(database, table)`` pairs.

    A name that already points at this lake is refreshed, so that rows written
    since then are seen; one that points elsewhere is declared again.  Only
    catalog entries change, never the tables' files.
    """
    tables = [(SILVER_DATABASE, name, lake.silver(name), silver_schema(feed)) for name, feed in FEEDS.items()]
    tables += [(GOLD_DATABASE, name, lake.gold(name), schema) for name, schema in marts.GOLD_SCHEMAS.items()]
    for database in (SILVER_DATABASE, GOLD_DATABASE):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for database, name, path, schema in tables:
        qualified = f"{database}.{name}"
        if spark.catalog.tableExists(qualified):
            facts = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
            if facts.get("Location", "").rstrip("/").endswith(path.split(":", 1)[-1].lstrip("/")):
                spark.catalog.refreshTable(qualified)
                continue
            spark.sql(f"DROP TABLE {qualified}")
        spark.catalog.createTable(qualified, path=path, source="parquet", schema=T.StructType.fromDDL(schema))
    return [(database, name) for database, name, _, _ in tables]


def table_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> DataFrame:
    """``schema_name, table_name, row_count`` of tables, selected by name."""
    counts = [
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(database).alias("schema_name"), F.lit(name).alias("table_name"), "row_count")
        for database, name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def extract_genre(spark: SparkSession, mart: DataFrame, database: str, genre: str) -> DataFrame:
    """Save ``mart`` as a managed table, and one genre's rows as another, created by a query on the first."""
    save_table(mart, f"{database}.films_by_genre", mode="overwrite")
    literal = genre.replace("\\", "\\\\").replace("'", "\\'")
    query = f"SELECT * FROM {database}.films_by_genre WHERE genre_name = '{literal}'"
    return create_table_as_select(spark, f"{database}.films_of_genre", query, replace=True)


# ---- jobs over raw tables ---------------------------------------------------

GENRE = "Adventure"


def run_publish_catalog_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every drop, build the gold tables, and count each silver and gold table by name."""
    lake = Lake.for_job(spark, source_dir, "publish_catalog_tables")
    ingest.ingest_incremental(spark, lake, ingest.raw_tables(spark, source_dir))
    silver = marts.lake_silver(spark, lake)
    gold.write_marts(silver, lake, drop_dates(spark, source_dir))
    marts.rebuild_finance(spark, silver, lake)
    return table_counts(spark, register_tables(spark, lake))


def run_genre_extract_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films of one genre, in a table created from the stored film-genre-language mart of all drops."""
    database = "extracts_" + re.sub(r"[^A-Za-z0-9]", "_", source_tag(source_dir)).lower()
    # A folder of its own: files that an earlier session's catalog left in the warehouse are not in the way.
    folder = Lake.for_job(spark, source_dir, "genre_extract_table").scratch("managed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    mart = marts.movie_genre_language(marts.raw_silver(spark, source_dir), drop_dates(spark, source_dir))
    return extract_genre(spark, mart, database, GENRE)


# ---- reference SQL ----------------------------------------------------------

GENRE_EXTRACT_SQL = sql.with_ctes(
    sql.SILVER_MOVIE_CTE,
    """languages AS (SELECT DISTINCT l.movieId AS movie_id, l.file_date, l.languageId AS id, count(*) AS n
  FROM raw_movie_language l GROUP BY ALL)""",
    """genres AS (SELECT DISTINCT movieId AS movie_id, file_date, genreId AS id FROM raw_movie_genre)""",
) + f"""SELECT f.title, f.duration_time, f.release_date, f.vote_average, l.language_name, g.genre_name, f.file_date AS create_date
FROM silver_movie f
JOIN (SELECT movie_id, file_date, unnest(range(n)) AS copy,
        (SELECT min(languageName) FROM raw_language d WHERE d.languageId = id AND d.file_date =
          (SELECT max(e.file_date) FROM raw_language e WHERE e.languageId = id AND e.file_date <= languages.file_date)) AS language_name
      FROM languages WHERE EXISTS (SELECT 1 FROM raw_language e WHERE e.languageId = id AND e.file_date <= languages.file_date)) l
  ON l.movie_id = f.movie_id AND l.file_date = f.file_date
JOIN (SELECT movie_id, file_date,
        (SELECT min(genreName) FROM raw_genre d WHERE d.genreId = id AND d.file_date =
          (SELECT max(e.file_date) FROM raw_genre e WHERE e.genreId = id AND e.file_date <= genres.file_date)) AS genre_name
      FROM genres) g
  ON g.movie_id = f.movie_id AND g.file_date = f.file_date
WHERE f.year_release_date >= 2000 AND g.genre_name = '{GENRE}'"""
