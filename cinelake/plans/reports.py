"""Budget and revenue reports over the finance table.

All nine reports are one function, :func:`finance_report`, with different
group keys, an optional release-year range and an optional top-k.  They count
finance rows, not films: a film counts once per country-company pair, which is
what the finance table holds.  The aggregation is partial on every task
before its one shuffle on the group key; a top-k report keeps only k rows per
task before the final merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.money import report_date, round_money
from cinelake.operators.dimensions import resolve_names
from cinelake.plans import sql
from cinelake.plans.ingest import refuse_conflicts
from cinelake.plans.marts import FINANCE_CTES, movie_finance, raw_silver
from cinelake.plans.silver import film_latest_state, last_drop
from cinelake.sources.feeds import MOVIE, MOVIE_LANGUAGE
from cinelake.sources.raw import read_raw


def finance_report(
    finance: DataFrame,
    keys: Sequence[str],
    years: tuple[int, int] | None = None,
    top: int | None = None,
    measures: str = "full",
) -> DataFrame:
    """Measures per group, by total revenue descending.

    ``count_movies`` counts rows whose first key is non-NULL (0 for the NULL
    group); sums skip NULLs; averages are rounded half-up to two places; the
    report date is the run date.  ``measures="totals"`` keeps the count and
    the two sums only.  ``top`` keeps the k groups with the largest total
    revenue, NULL totals last, ties broken by the keys ascending, NULL last.
    """
    rows = finance
    if years is not None:
        rows = rows.where(F.col("year_release_date").between(years[0], years[1]))
    aggs = [
        F.count(keys[0]).alias("count_movies"),
        F.sum("budget").alias("total_budget"),
        F.avg("budget").alias("avg_budget"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("revenue").alias("avg_revenue"),
    ]
    grouped = rows.groupBy(*keys).agg(*aggs)
    if measures == "totals":
        out = grouped.select(*keys, "count_movies", "total_budget", "total_revenue")
    else:
        out = grouped.select(
            *keys, "count_movies", "total_budget", round_money("avg_budget").alias("avg_budget"),
            "total_revenue", round_money("avg_revenue").alias("avg_revenue"),
            report_date().alias("report_date"),
        )
    order = [F.desc_nulls_last("total_revenue")] + [F.asc_nulls_last(k) for k in keys]
    out = out.orderBy(*order)
    return out.limit(top) if top is not None else out


def original_language_report(films: DataFrame, links: DataFrame, languages: DataFrame, roles: DataFrame) -> DataFrame:
    """Films, budget and revenue per original language, by total revenue descending.

    ``films`` has one row per film, ``links`` are raw film-language links with
    their role, ``languages`` and ``roles`` have one name per id.  Links are
    reduced to distinct films per language name before money is joined, so a
    film counts once per language however often it was linked.
    """
    original = roles.where(F.lower(F.trim("language_role")) == "original").select(F.col("role_id").alias("languageRoleId"))
    names = languages.select(F.col("language_id").alias("languageId"), "language_name")
    spoken = links.join(original, "languageRoleId", "left_semi").join(names, "languageId")
    spoken = spoken.select(F.col("movieId").alias("movie_id"), "language_name").distinct()
    grouped = spoken.join(films.select("movie_id", "budget", "revenue"), "movie_id").groupBy("language_name").agg(
        F.count(F.lit(1)).alias("count_movies"),
        F.sum("budget").alias("total_budget"), round_money(F.avg("budget")).alias("avg_budget"),
        F.sum("revenue").alias("total_revenue"), round_money(F.avg("revenue")).alias("avg_revenue"),
    )
    return grouped.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("language_name"))


COUNTRY = ["country_name"]
COMPANY = ["company_name"]
COMPANY_YEAR = ["company_name", "year_release_date"]
PERIOD = (2010, 2015)
TOP = 10


def _finance(spark: SparkSession, source_dir: str) -> DataFrame:
    return movie_finance(raw_silver(spark, source_dir))


def run_country_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count, total budget and total revenue per production country."""
    return finance_report(_finance(spark, source_dir), COUNTRY, measures="totals")


def run_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per production country."""
    return finance_report(_finance(spark, source_dir), COUNTRY)


def run_country_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per production country, films released 2010-2015."""
    return finance_report(_finance(spark, source_dir), COUNTRY, years=PERIOD)


def run_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per production company."""
    return finance_report(_finance(spark, source_dir), COMPANY)


def run_company_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per production company and release year, 2010-2015."""
    return finance_report(_finance(spark, source_dir), COMPANY_YEAR, years=PERIOD)


def run_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the highest total revenue."""
    return finance_report(_finance(spark, source_dir), COUNTRY, top=TOP)


def run_top_countries_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the highest total revenue for films of 2010-2015."""
    return finance_report(_finance(spark, source_dir), COUNTRY, years=PERIOD, top=TOP)


def run_top_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten companies with the highest total revenue."""
    return finance_report(_finance(spark, source_dir), COMPANY, top=TOP)


def run_top_company_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten company-year pairs with the highest total revenue among films of 2010-2015."""
    return finance_report(_finance(spark, source_dir), COMPANY_YEAR, years=PERIOD, top=TOP)


def run_original_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film count, budget and revenue per original language; fails if a drop holds two rows for one film."""
    silver, drop = raw_silver(spark, source_dir), last_drop(spark, source_dir)
    refuse_conflicts(silver("movie"), MOVIE)
    return original_language_report(
        film_latest_state(silver("movie")),
        read_raw(spark, source_dir, MOVIE_LANGUAGE),
        resolve_names(silver("language"), "language_id", "language_name", as_of=drop),
        resolve_names(silver("language_role"), "role_id", "language_role", as_of=drop),
    )


# ---- reference SQL ----------------------------------------------------------


def _money_sql(c: str) -> str:
    # Through text, so 1.005 rounds to 1.01 as the shortest decimal form reads.
    return f"CAST(CAST(avg({c}) AS VARCHAR) AS DECIMAL(18,2))"


def _report_sql(keys: Sequence[str], years: tuple[int, int] | None = None, top: int | None = None,
                totals: bool = False) -> str:
    k = ", ".join(keys)
    where = f"WHERE year_release_date BETWEEN {years[0]} AND {years[1]}" if years else ""
    if totals:
        cols = f"{k}, count({keys[0]}) AS count_movies, sum(budget) AS total_budget, sum(revenue) AS total_revenue"
    else:
        cols = (f"{k}, count({keys[0]}) AS count_movies, sum(budget) AS total_budget, "
                f"{_money_sql('budget')} AS avg_budget, sum(revenue) AS total_revenue, "
                f"{_money_sql('revenue')} AS avg_revenue, strftime(current_date, '%Y-%m-%d') AS report_date")
    order = "total_revenue DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in keys)
    limit = f"LIMIT {top}" if top else ""
    return sql.with_ctes(*FINANCE_CTES) + f"SELECT {cols} FROM finance {where} GROUP BY {k} ORDER BY {order} {limit}"


COUNTRY_TOTALS_SQL = _report_sql(COUNTRY, totals=True)
COUNTRY_SQL = _report_sql(COUNTRY)
COUNTRY_PERIOD_SQL = _report_sql(COUNTRY, years=PERIOD)
COMPANY_SQL = _report_sql(COMPANY)
COMPANY_YEAR_SQL = _report_sql(COMPANY_YEAR, years=PERIOD)
TOP_COUNTRIES_SQL = _report_sql(COUNTRY, top=TOP)
TOP_COUNTRIES_PERIOD_SQL = _report_sql(COUNTRY, years=PERIOD, top=TOP)
TOP_COMPANIES_SQL = _report_sql(COMPANY, top=TOP)
TOP_COMPANY_YEARS_SQL = _report_sql(COMPANY_YEAR, years=PERIOD, top=TOP)
ORIGINAL_LANGUAGE_SQL = sql.with_ctes(
    sql.SILVER_MOVIE_CTE, sql.LATEST_FILMS_CTE,
    sql.resolved_cte("languages", "raw_language", "languageId", "languageName", "language_id", "language_name", as_of=sql.LAST_DROP),
    sql.resolved_cte("roles", "raw_language_role", "roleId", "languageRole", "role_id", "language_role", as_of=sql.LAST_DROP),
) + f"""SELECT language_name, count(*) AS count_movies, sum(budget) AS total_budget, {_money_sql('budget')} AS avg_budget,
  sum(revenue) AS total_revenue, {_money_sql('revenue')} AS avg_revenue
FROM (SELECT DISTINCT l.movieId AS movie_id, n.language_name FROM raw_movie_language l
      JOIN roles r ON l.languageRoleId = r.role_id AND lower(trim(r.language_role)) = 'original'
      JOIN languages n ON l.languageId = n.language_id) s
JOIN latest_films USING (movie_id) GROUP BY language_name ORDER BY total_revenue DESC NULLS LAST, language_name"""
