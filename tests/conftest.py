import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LINE_SCHEMA = "file string, line_no bigint, value string"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reelstats-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reelstats-test-")


def lines_of(spark, text: str, file: str = "f0.txt", start: int = 1):
    """A line table from text, one row per line, numbered from ``start``."""
    rows = [(file, start + i, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def folder(sf: str) -> str:
    """A data folder under TEST_DATA_DIR; ``odd`` sits beside the sf folders."""
    base = os.environ["TEST_DATA_DIR"]
    path = os.path.join(base, sf)
    return path if os.path.isdir(path) else os.path.join(os.path.dirname(base.rstrip("/")), sf)
