"""SQL text shared by the reference SQL of the jobs (DuckDB dialect).

Each query module keeps its own reference SQL as a constant beside its code;
those constants are built from the common table expressions here, which
restate the silver conversions and the catalogue's current state over the raw
tables (registered as views under their own names).  Tests run them in DuckDB
and compare with the Spark result.
"""

from __future__ import annotations

from cinelake.functions.parse import DECIMAL_PATTERN, INTEGER_PATTERN, ISO_DATE_PATTERN


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def _typed(col: str, pattern: str, sql_type: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_matches({t}, '{pattern}') THEN TRY_CAST({t} AS {sql_type}) END"


def parse_double_sql(col: str) -> str:
    return _typed(col, DECIMAL_PATTERN, "DOUBLE")


def parse_int_sql(col: str) -> str:
    return _typed(col, INTEGER_PATTERN, "INTEGER")


def parse_date_sql(col: str) -> str:
    return _typed(col, ISO_DATE_PATTERN, "DATE")


SILVER_MOVIE_CTE = f"""silver_movie AS (
  SELECT DISTINCT
    movieId AS movie_id,
    title,
    {parse_double_sql('budget')} AS budget,
    {parse_double_sql('popularity')} AS popularity,
    {parse_int_sql('yearReleaseDate')} AS year_release_date,
    {parse_date_sql('releaseDate')} AS release_date,
    {parse_double_sql('revenue')} AS revenue,
    {parse_double_sql('voteAverage')} AS vote_average,
    {parse_int_sql('durationTime')} AS duration_time,
    {parse_int_sql('voteCount')} AS vote_count,
    file_date
  FROM raw_movie
)"""

# Should a drop hold two rows for one film, the latest state takes the larger
# values column by column, NULL counting as smallest (as Spark orders structs).
TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "title", "budget", "popularity", "year_release_date", "release_date", "revenue", "vote_average",
    "duration_time", "vote_count"])

LATEST_FILMS_CTE = """latest_films AS (
  SELECT s.* EXCLUDE (rn), d.deliveries
  FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY file_date DESC, {tie}) AS rn
    FROM silver_movie WHERE movie_id IS NOT NULL
  ) s
  JOIN (
    SELECT movie_id, CAST(count(DISTINCT file_date) AS INTEGER) AS deliveries
    FROM silver_movie WHERE movie_id IS NOT NULL GROUP BY movie_id
  ) d USING (movie_id)
  WHERE rn = 1
)""".replace("{tie}", TIE_BREAK)

LAST_DROP = "(SELECT max(file_date) FROM raw_movie)"


def resolved_cte(name: str, raw: str, id_col: str, name_col: str, out_id: str, out_name: str,
                 as_of: str | None = None, exact: str | None = None) -> str:
    """A dimension resolved to one name per id as of (or exactly at) a drop."""
    cond = f"{id_col} IS NOT NULL"
    if as_of:
        cond += f" AND file_date <= {as_of}"
    if exact:
        cond += f" AND file_date = {exact}"
    return f"""{name} AS (
  SELECT {id_col} AS {out_id}, min({name_col}) AS {out_name}, file_date
  FROM {raw}
  WHERE {cond}
    AND file_date = (SELECT max(file_date) FROM {raw} r2 WHERE r2.{id_col} = {raw}.{id_col}
                     {'AND r2.file_date <= ' + as_of if as_of else ''}
                     {'AND r2.file_date = ' + exact if exact else ''})
  GROUP BY {id_col}, file_date
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
