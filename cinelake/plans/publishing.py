"""Publishing film queries to other users as views.

The catalogue's current state is exposed three ways: a session view for the
current user, an application-wide view every session of the Spark
application can read, and a permanent view over a stored catalog table.
A second session checks what each scope makes visible to other users.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cinelake.config import Lake, source_tag
from cinelake.plans.catalogue import summary
from cinelake.plans.silver import latest_films
from cinelake.sinks.views import application_view, permanent_view, session_view


def _visible(spark: SparkSession, name: str) -> bool:
    try:
        spark.table(name).schema
        return True
    except Exception:
        return False


def publish_films(spark: SparkSession, films: DataFrame, lake: Lake, database: str, name: str = "films") -> DataFrame:
    """Publish the films at the three scopes; one row per scope with what another session sees."""
    published = {
        "session": session_view(films, name),
        "application": application_view(films, name),
        "permanent": permanent_view(spark, films, database, f"{name}_table", name, lake.path("published", name)),
    }
    other = spark.newSession()
    rows = []
    for scope, view in published.items():
        seen = _visible(other, view)
        rows.append((scope, view, seen, (other if seen else spark).table(view).count()))
    return spark.createDataFrame(rows, "scope string, view_name string, visible_to_other_sessions boolean, rows bigint")


def run_view_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the film catalogue as session, application-wide and permanent views."""
    lake = Lake.for_job(spark, source_dir, "view_scopes")
    database = "published_" + re.sub(r"[^A-Za-z0-9]", "_", source_tag(source_dir)).lower()
    return publish_films(spark, summary(latest_films(spark, source_dir)), lake, database)
