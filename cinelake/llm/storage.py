"""Intermediate tables of one run, kept in the folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cinelake.config import shared_root


class Workspace:
    """A fresh folder for one run.

    ``store`` writes a frame as a Parquet table and reads it back, so that a
    later step (or a task that runs again after an executor was lost) reads the
    table and does not repeat the work.  ``discard`` removes tables that this
    workspace wrote and that no returned frame reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_root(spark)}/_scratch/{name}-{uuid.uuid4().hex[:12]}"
        self._stored: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        self._stored.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        for name in names:
            if name in self._stored:
                target = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
                target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
                self._stored.discard(name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
