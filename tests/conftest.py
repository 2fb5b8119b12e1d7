import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from cinelake.config import Lake


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cinelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    # Tests have no cluster folder: give the session one only where it has none.
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    if not session.conf.get("spark.cinelake.root", None):
        session.conf.set("spark.cinelake.root", os.path.join(scratch, "lake"))
    yield session
    session.stop()


@pytest.fixture
def lake(spark):
    return Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
