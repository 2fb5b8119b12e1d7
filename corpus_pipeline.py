"""A corpus from raw documents to packed training sequences.

``run(spark, folder)`` applies the stages in order to the folder's
``documents`` table.  Each stage's result is written to shared storage and read
again as the documents of the next; all but the last keep the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import decontamination, exact_dedup, packing, similarity_join, toxicity
from cinelake.llm.storage import Workspace, documents


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train on the folder's labels and drop the documents that the network rejects."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.train_on(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that similar shingles link."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every remaining document in a training sequence."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    work, docs = Workspace(spark, "corpus"), documents(spark, folder)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, folder), name)
    return docs
