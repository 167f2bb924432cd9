"""Write reports as ``key<TAB>value`` text lines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_MODES = ("errorifexists", "overwrite")


def check_output(spark: SparkSession, path: str, mode: str = "errorifexists") -> None:
    """Fail unless a report may be written to ``path``, before any work is done for it."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    if mode == "overwrite":
        return
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return
        raise
    raise FileExistsError(f"output folder exists: {path}")


def write_report(report: DataFrame, path: str, order_by: list, mode: str = "errorifexists") -> None:
    """Write ``key``, a tab and ``value`` per row, in ``order_by`` order.

    The sort is a range-partitioned sort, so part files follow each other in
    order and no single task holds the whole report. ``mode`` is
    ``errorifexists`` (refuse an existing folder) or ``overwrite`` (replace it).
    Not the CSV writer, which would quote and trim fields.
    """
    check_output(report.sparkSession, path, mode)
    lines = report.orderBy(*order_by).select(F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("value"))
    lines.write.mode(mode).text(path)
