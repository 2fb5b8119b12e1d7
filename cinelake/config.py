"""Where the lake lives and how a run is stamped.

A :class:`Lake` is a root URI with one folder per layer.  Jobs never invent a
location: the root comes from the caller, from the session setting
``spark.cinelake.root``, or from the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Nothing falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import SparkSession

ROOT_SETTING = "spark.cinelake.root"


def shared_root(spark: SparkSession) -> str:
    """The folder under which this application may keep tables.

    ``spark.cinelake.root`` wins; otherwise a ``cinelake`` folder inside the
    session's checkpoint directory, which on a cluster is shared storage, and
    failing that inside the catalog's warehouse folder.
    """
    root = spark.conf.get(ROOT_SETTING, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint:
            spark.sparkContext.setCheckpointDir(checkpoint)
            checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                f"No shared folder for tables: set {ROOT_SETTING} or spark.checkpoint.dir"
            )
        return warehouse.rstrip("/") + "/cinelake"
    return checkpoint.rstrip("/") + "/cinelake"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, using the configured folder.

    Only the cluster's own setting is used; a lake root given by
    ``spark.cinelake.root`` provides a ``_checkpoints`` folder when the
    session has none.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        raise RuntimeError("No checkpoint folder: set spark.checkpoint.dir")
    sc.setCheckpointDir(root.rstrip("/") + "/_checkpoints")


def source_tag(source_dir: str) -> str:
    """A short, readable and unique folder name for an input folder."""
    tail = re.sub(r"[^A-Za-z0-9._-]", "_", source_dir.rstrip("/").split("/")[-1]) or "src"
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:8]
    return f"{tail}-{digest}"


@dataclass(frozen=True)
class Lake:
    """Layered table locations under one root URI."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def silver(self, table: str) -> str:
        return self.path("silver", table)

    def gold(self, table: str) -> str:
        return self.path("gold", table)

    def history(self, table: str) -> str:
        return self.path("history", table)

    def state(self, name: str) -> str:
        return self.path("_state", name)

    def scratch(self, name: str) -> str:
        """A fresh folder for this run only, never reused."""
        return self.path("_scratch", f"{name}-{uuid.uuid4().hex[:12]}")

    @staticmethod
    def for_job(spark: SparkSession, source_dir: str, job: str) -> "Lake":
        """A lake of its own for one job over one input folder."""
        return Lake(f"{shared_root(spark)}/{source_tag(source_dir)}/{job}")


@dataclass(frozen=True)
class RunStamp:
    """Audit values written on every loaded row: the run's start and environment."""

    environment: str = "dev"
    started_at: datetime = field(
        default_factory=lambda: datetime.now().replace(microsecond=0)
    )


def cluster_settings(input_bytes: int, cores: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of input on ``cores`` task slots.

    Scans split files into partitions of about ``partition_bytes``; shuffles
    start with enough partitions for the input to fit in that size (at least
    two waves of the cluster), and adaptive execution coalesces small ones,
    splits skewed join partitions and turns joins with a small measured side
    into broadcasts.  Returns ``{setting: value}`` for ``SparkSession.builder.config``.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
    }
