"""Publishing query results as views of three scopes.

- a *session* view (temporary) is seen only by the session that made it;
- an *application* view (global temporary, in ``global_temp``) is seen by
  every session of the Spark application;
- a *permanent* view is stored in the catalog over a catalog table, so it
  outlives the application when the catalog is persistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def session_view(df: DataFrame, name: str) -> str:
    df.createOrReplaceTempView(name)
    return name


def application_view(df: DataFrame, name: str) -> str:
    df.createOrReplaceGlobalTempView(name)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{name}"


def permanent_view(spark: SparkSession, df: DataFrame, database: str, table: str, view: str, path: str,
                   select: str = "*") -> str:
    """Store ``df`` as an external catalog table at ``path`` and define a view over it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    df.write.mode("overwrite").option("path", path).saveAsTable(f"{database}.{table}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS SELECT {select} FROM {database}.{table}")
    return f"{database}.{view}"
