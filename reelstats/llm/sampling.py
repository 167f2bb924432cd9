"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CLASSES = 10_000


def sample_per_class(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, or all rows of a rarer one.

    Rows are taken by a hash of ``key``, so the same data give the same sample.
    Only the ``MAX_CLASSES`` most frequent values are used: their shares are sent
    to all tasks, so that no class is gathered in one of them.
    """
    share = rows.groupBy(label).agg((F.lit(float(per_class)) / F.count(F.lit(1))).alias("_share"))
    share = F.broadcast(share.withColumnRenamed(label, "_label").orderBy("_share").limit(MAX_CLASSES))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    return (
        rows.join(share, F.col(label) == F.col("_label")).where(place < F.col("_share")).drop("_share", "_label")
    )
