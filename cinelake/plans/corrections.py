"""Changes to what was already loaded: erased people and corrected drops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.config import Lake, RunStamp
from cinelake.operators.compare import state_difference
from cinelake.operators.conform import conform, stamp
from cinelake.plans import filmography, gold, history, ingest, marts
from cinelake.sinks.tables import delete_stored_rows, discard, empty_partitions, materialize, overwrite_table, read_table, replace_partitions
from cinelake.sources.feeds import DROP_COLUMN, FEEDS, UPSERT, silver_schema
from cinelake.sources.raw import only_drops, read_raw

ERASED_FROM = ("person", "movie_cast")
#: The job's default request: so many people with the largest ids.
ERASED_PEOPLE = 10


def erase_people(spark: SparkSession, lake: Lake, people: Sequence[int]) -> DataFrame:
    """Remove people and their credits from every drop of the stored tables and from the filmography.

    One row ``table_name, file_date, rows_removed, rows_left`` per partition
    that lost rows.  Rows without a person stay; unknown and repeated ids make no
    difference.  The filmography loses the people's rows and keeps all others.
    """
    doomed = F.col("person_id").isin(sorted(set(people)))
    lost = []
    for name in ERASED_FROM:
        lost += [(name, *row) for row in delete_stored_rows(spark, lake.silver(name), silver_schema(FEEDS[name]), DROP_COLUMN, doomed)]
    filmography.erase_from_filmography(spark, lake, doomed)
    return spark.createDataFrame(lost, "table_name string, file_date string, rows_removed bigint, rows_left bigint")


REPORT_SCHEMA = "table_name string, rows_before bigint, rows_after bigint, rows_removed bigint, rows_added bigint"


class _Report:
    """Gathers one line per table whose contents changed."""

    def __init__(self) -> None:
        self.lines: list[tuple] = []

    def add(self, table: str, before: DataFrame, after: DataFrame, ignore: Sequence[str] = (), others: int = 0) -> bool:
        """``others`` rows are outside the comparison and the same in both states."""
        rows = state_difference(before, after, [c for c in before.columns if c not in ignore]).first()
        changed = rows.rows_removed + rows.rows_added > 0
        if changed:
            self.lines.append((table, rows.rows_before + others, rows.rows_after + others, rows.rows_removed, rows.rows_added))
        return changed


def _reload_silver(spark: SparkSession, lake: Lake, raw: ingest.RawReader, drop: str, run: RunStamp, report: _Report) -> None:
    """Give each feed's partition exactly the rows that the drop now delivers."""
    delivered = {}
    for name, feed in FEEDS.items():
        delivered[name] = stamp(conform(only_drops(raw(feed), drop), feed), run)
        if feed.mode == UPSERT and feed.conflict_check:
            ingest.refuse_conflicts(delivered[name], feed)
    for name, feed in FEEDS.items():
        path, of_drop = lake.silver(name), F.col(DROP_COLUMN) == F.lit(drop)
        stored = read_table(spark, path, silver_schema(feed))
        scratch = lake.scratch(f"reload-{name}")
        new = materialize(delivered[name], scratch)
        if report.add(name, stored.where(of_drop), new, ["ingestion_date"], stored.where(~of_drop).count()):
            if new.isEmpty():
                empty_partitions(new, path, DROP_COLUMN, [drop])
            else:
                replace_partitions(new, path, DROP_COLUMN)
        discard(spark, scratch)


def _reload_gold(spark: SparkSession, lake: Lake, drops: Sequence[str], report: _Report) -> None:
    """Bring all marts in line with silver; a name corrected in one drop may show in the marts of later ones."""
    silver = marts.lake_silver(spark, lake)
    for table, build in marts.DATED_BUILDERS.items():
        scratch = lake.scratch(f"reload-{table}")
        new, stored = materialize(build(silver, list(drops)), scratch), marts.read_dated_mart(spark, lake, table)
        if report.add(table, stored, new):
            gold.repair_marts(spark, silver, lake, drops, {table: new})
        discard(spark, scratch)
    scratch = lake.scratch(f"reload-{marts.FINANCE_TABLE}")
    new = materialize(marts.movie_finance(silver), scratch)
    if report.add(marts.FINANCE_TABLE, read_table(spark, lake.gold(marts.FINANCE_TABLE), marts.GOLD_SCHEMAS[marts.FINANCE_TABLE]), new):
        overwrite_table(new, lake.gold(marts.FINANCE_TABLE))
    discard(spark, scratch)


def reload_drop(spark: SparkSession, lake: Lake, raw: ingest.RawReader, drop: str, environment: str = "dev") -> DataFrame:
    """Load a drop again that its sender corrected, and carry the correction to the marts and the film history.

    Unlike a normal load, rows that the correction withdrew go.  Partitions
    whose contents stay are not written.  ``raw`` reads all drops, the corrected
    one included.  Returns ``table_name, rows_before, rows_after, rows_removed,
    rows_added`` of each table that changed, over all its drops.
    """
    report = _Report()
    _reload_silver(spark, lake, raw, drop, RunStamp(environment), report)
    _reload_gold(spark, lake, ingest.all_drops(spark, raw), report)
    films = history.FilmHistory(spark, lake)
    scratch = lake.scratch("reload-history")
    before = materialize(films.rows().select(*history.OUTPUT), scratch)
    report.add("film_history", before, films.update(raw(FEEDS["movie"])).rows().select(*history.OUTPUT))
    discard(spark, scratch)
    return spark.createDataFrame(report.lines, REPORT_SCHEMA)


def load_everything(spark: SparkSession, lake: Lake, raw: ingest.RawReader) -> None:
    """All drops in silver, gold and the film history."""
    ingest.ingest_incremental(spark, lake, raw)
    silver = marts.lake_silver(spark, lake)
    gold.write_marts(silver, lake, ingest.all_drops(spark, raw))
    marts.rebuild_finance(spark, silver, lake)
    history.FilmHistory(spark, lake).update(raw(FEEDS["movie"]))


# ---- jobs over raw tables ---------------------------------------------------


def run_erase_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load people and credits of every drop, then erase the ten people with the largest ids."""
    lake = Lake.for_job(spark, source_dir, "erase_people")
    raw = ingest.raw_tables(spark, source_dir)
    ingest.ingest_drops(spark, lake, raw, ingest.all_drops(spark, raw), RunStamp(), ["movie", *ERASED_FROM])
    filmography.rebuild_filmography(spark, marts.lake_silver(spark, lake), lake)
    ids = read_raw(spark, source_dir, "person").select("personId").where("personId IS NOT NULL").distinct()
    return erase_people(spark, lake, [r[0] for r in ids.orderBy(F.desc("personId")).limit(ERASED_PEOPLE).collect()])


ERASE_PEOPLE_SQL = """WITH gone AS (SELECT DISTINCT personId FROM raw_person WHERE personId IS NOT NULL ORDER BY personId DESC LIMIT 10),
rows AS (SELECT 'person' AS table_name, file_date, personId FROM (SELECT DISTINCT personId, personName, file_date FROM raw_person)
  UNION ALL SELECT 'movie_cast', file_date, personId FROM raw_movie_cast)
SELECT table_name, file_date, count(g.personId) AS rows_removed, count(*) - count(g.personId) AS rows_left
FROM rows r LEFT JOIN gone g ON r.personId = g.personId GROUP BY table_name, file_date HAVING count(g.personId) > 0"""
