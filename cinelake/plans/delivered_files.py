"""Jobs over delivered files as they are: unknown layouts, changed layouts and broken records.

Each job takes ``{drop: path}``, as every delivery has a folder or file of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.config import Lake
from cinelake.operators.conform import conform
from cinelake.operators.profile import profile_columns
from cinelake.plans.ingest import refuse_conflicts
from cinelake.sinks.tables import materialize, read_table, replace_partitions
from cinelake.sources.feeds import DROP_COLUMN, FEEDS, Feed
from cinelake.sources.text_files import BROKEN, by_header, csv_records, json_array_records, json_line_records, read_headed_csv

Deliveries = Mapping[str, str]


def _every_drop(deliveries: Deliveries, read: Callable[[str], DataFrame]) -> DataFrame:
    """The rows of all deliveries with their drop; each file is read with its own header."""
    return reduce(DataFrame.unionByName, [read(path).withColumn(DROP_COLUMN, F.lit(drop)) for drop, path in sorted(deliveries.items())])


def profile_film_files(spark: SparkSession, deliveries: Deliveries) -> DataFrame:
    """What each column of delivered film CSV files is called and holds, before a schema is declared for them."""
    parts = [profile_columns(read_headed_csv(spark, path).withColumn(DROP_COLUMN, F.lit(drop)), DROP_COLUMN) for drop, path in sorted(deliveries.items())]
    return reduce(DataFrame.unionByName, parts)


#: Headers that senders spell in another way than the feed's declaration does.
FILM_SPELLINGS = {"renueve": "revenue", "voteaccount": "voteCount", "yearrealesedate": "yearReleaseDate"}

FILM_LAYOUT_SCHEMA = (
    "movie_id BIGINT, title STRING, budget DOUBLE, popularity DOUBLE, year_release_date INT, release_date DATE, revenue DOUBLE, "
    "vote_average DOUBLE, duration_time INT, vote_count INT, movie_status STRING, file_date STRING"
)


def load_film_layouts(spark: SparkSession, lake: Lake, deliveries: Deliveries) -> DataFrame:
    """Load film files whose columns differ between drops into one table, partitioned by drop.

    Columns are found by their header.  One that a file lacks is NULL.  Rows
    become those of the film feed with their status; two different rows for one
    film within a drop make the load fail before anything is written.
    """
    feed = FEEDS["movie"]
    columns = [f.name for f in T.StructType.fromDDL(feed.raw_schema).fields if f.name != DROP_COLUMN]
    texts = _every_drop(deliveries, lambda path: by_header(read_headed_csv(spark, path), columns, FILM_SPELLINGS))
    with_status = Feed(
        feed.name, feed.raw_table, feed.raw_schema, feed.delivery, (*feed.columns, ("movie_status", lambda: F.col("movieStatus"))), feed.mode, feed.key, feed.conflict_check
    )
    films = conform(texts.withColumn("movieId", F.col("movieId").try_cast("bigint")), with_status)
    films = materialize(films, lake.scratch("film_layouts"))
    refuse_conflicts(films, with_status)
    path = lake.silver("movie_layouts")
    replace_partitions(films, path, DROP_COLUMN)
    return read_table(spark, path, FILM_LAYOUT_SCHEMA)


QUARANTINE_SCHEMA = "record STRING, feed STRING, file_date STRING"
_READERS = {"csv": csv_records, "json": json_line_records, "array": json_array_records}


def _layout(feed: Feed) -> str:
    return "array" if feed.delivery.format == "json" and feed.delivery.options.get("multiLine") == "true" else feed.delivery.format


def load_damaged_files(spark: SparkSession, lake: Lake, deliveries: Mapping[str, Deliveries]) -> DataFrame:
    """Load the intact records of each feed and set the broken ones aside: ``feed, file_date, loaded, quarantined``.

    ``deliveries`` maps a feed's name to its files.  Intact records go to a
    table per feed under ``bronze``, with their declared types; a value that does
    not convert is NULL and no damage.  The text of each broken record goes,
    whole, to ``bronze/quarantine``.
    """
    counts = []
    for name, files in deliveries.items():
        feed = FEEDS[name]
        fields = [f for f in T.StructType.fromDDL(feed.raw_schema).fields if f.name != DROP_COLUMN]
        read = _READERS[_layout(feed)]
        records = _every_drop(files, lambda path: read(spark, path, [f.name for f in fields]))
        # Files are parsed once; what follows reads the parsed records.
        records = materialize(records, lake.scratch(f"records-{feed.raw_table}"))
        broken = F.col(BROKEN).isNotNull()
        typed = records.where(~broken).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields], DROP_COLUMN)
        replace_partitions(typed, lake.path("bronze", feed.raw_table), DROP_COLUMN)
        aside = records.where(broken).select(F.col(BROKEN).alias("record"), F.lit(feed.raw_table).alias("feed"), DROP_COLUMN)
        replace_partitions(aside, lake.path("bronze", "quarantine"), ["feed", DROP_COLUMN])
        counts.append(records.groupBy(F.lit(feed.raw_table).alias("feed"), DROP_COLUMN).agg(
            F.count_if(~broken).alias("loaded"), F.count_if(broken).alias("quarantined")))
    return reduce(DataFrame.unionByName, counts)
