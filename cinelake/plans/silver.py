"""Silver rows and the film catalogue's current state.

Silver rows are a pure function of a drop's raw rows, so a query that only
reads silver can derive them from the raw tables inside its own plan: Catalyst
then prunes columns and pushes drop filters into the raw scan, and nothing is
materialised.  Jobs that maintain the stored silver tables (``plans.ingest``)
use the same functions and write the result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import RunStamp
from cinelake.operators.conform import conform, stamp
from cinelake.operators.dedupe import latest_per_key
from cinelake.operators.dimensions import resolve_names
from cinelake.sources.feeds import FEEDS, Feed
from cinelake.sources.raw import only_drops, read_raw

FILM_COLUMNS = [
    "movie_id", "title", "budget", "popularity", "year_release_date", "release_date",
    "revenue", "vote_average", "duration_time", "vote_count",
]


def silver_rows(raw: DataFrame, feed: Feed | str, run: RunStamp | None = None) -> DataFrame:
    """A feed's silver rows from its raw rows; audit columns only when ``run`` is given."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    rows = conform(raw, feed)
    return stamp(rows, run) if run is not None else rows


def silver_from_raw(
    spark: SparkSession,
    source_dir: str,
    feed: Feed | str,
    drops: str | Iterable[str] | None = None,
    run: RunStamp | None = None,
) -> DataFrame:
    """Silver rows of a feed for some drops (all when ``drops`` is None), read from raw tables."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return silver_rows(only_drops(read_raw(spark, source_dir, feed), drops), feed, run)


def film_latest_state(silver_movie: DataFrame, upto: str | None = None) -> DataFrame:
    """One row per non-NULL ``movie_id``: its row from the latest drop that delivered it.

    ``upto`` limits the drops considered (inclusive).  ``deliveries`` counts the
    distinct drops that delivered the film.  Both aggregations group by
    ``movie_id`` (plus the drop), so they run in one shuffle.
    """
    films = silver_movie.select(*FILM_COLUMNS, "file_date").where(F.col("movie_id").isNotNull())
    if upto is not None:
        films = films.where(F.col("file_date") <= F.lit(upto))
    per_drop = latest_per_key(films, ["movie_id", "file_date"], order="file_date")
    return latest_per_key(per_drop, ["movie_id"], order="file_date", count_as="deliveries")


def latest_films(spark: SparkSession, source_dir: str, upto: str | None = None) -> DataFrame:
    """The catalogue's current state read from the raw film table."""
    return film_latest_state(silver_from_raw(spark, source_dir, "movie"), upto)


def resolved_dimension(
    spark: SparkSession,
    source_dir: str,
    feed: str,
    as_of: str | None = None,
    exact_drop: str | None = None,
) -> DataFrame:
    """``id, name, file_date`` for a dimension feed resolved as of a drop."""
    f = FEEDS[feed]
    id_col, name_col = f.business_columns
    silver = silver_from_raw(spark, source_dir, f)
    return resolve_names(silver, id_col, name_col, as_of=as_of, exact_drop=exact_drop)


def last_drop(spark: SparkSession, source_dir: str) -> str:
    """The latest drop date delivered by the film feed (a one-value aggregate)."""
    return read_raw(spark, source_dir, "movie").agg(F.max("file_date")).first()[0]


def drop_dates(spark: SparkSession, source_dir: str, feed: str = "movie") -> list[str]:
    """Distinct drop dates of a feed, ascending; a short list of dates, one per delivery."""
    rows = read_raw(spark, source_dir, feed).select("file_date").distinct().orderBy("file_date").collect()
    return [r[0] for r in rows]
