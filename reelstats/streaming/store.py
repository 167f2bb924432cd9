"""Stored tables written without ever deleting or rewriting a folder.

Versioned tables: each merge writes a complete new version folder ``v=<n>``
and a ``_commit`` folder inside it last; a version counts only once its
``_commit`` folder has Spark's ``_SUCCESS`` marker. Readers take the highest
committed version, so a merge that dies half-way leaves the previous version
current, and the next merge takes a number no folder has used yet. Old
versions are kept for the owner of the table to expire.

Batch tables: output of stream micro-batch ``n`` goes to
``batch=<n>/attempt=<uuid>``. A batch replayed after a failure is written again,
and readers take one committed attempt per batch, so it is counted once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = hadoop_path(spark, path)
    return fs.exists(hpath)


def _children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, root, _ = hadoop_path(spark, path)
    if not fs.exists(root):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(root) if s.getPath().getName().startswith(prefix))


def _all_versions(spark: SparkSession, table_path: str) -> list[int]:
    return sorted(int(n[2:]) for n in _children(spark, table_path, "v=") if n[2:].isdigit())


def _glob_parents(spark: SparkSession, pattern: str, levels: int) -> list[str]:
    """Paths ``levels`` folders above every match of a glob, from one listing call."""
    fs, hpattern, _ = hadoop_path(spark, pattern)
    matches = fs.globStatus(hpattern)
    out = []
    for status in matches or []:
        path = status.getPath()
        for _ in range(levels):
            path = path.getParent()
        out.append(path.toString())
    return sorted(out)


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Version numbers whose commit marker exists, found with one glob."""
    folders = _glob_parents(spark, f"{table_path.rstrip('/')}/v=*/_commit/_SUCCESS", 2)
    names = [f.rstrip("/").rsplit("/", 1)[-1] for f in folders]
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def version_path(table_path: str, version: int, part: str) -> str:
    return f"{table_path.rstrip('/')}/v={version:010d}/{part}"


def read_part(spark: SparkSession, table_path: str, part: str, schema: str) -> DataFrame:
    """A part of the latest committed version, or an empty frame of ``schema``."""
    version = latest_version(spark, table_path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(table_path, version, part))


def commit(spark: SparkSession, table_path: str, parts: dict[str, DataFrame]) -> int:
    """Write ``parts`` as a new version and mark it committed."""
    used = _all_versions(spark, table_path)
    version = used[-1] + 1 if used else 0
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(version_path(table_path, version, name))
    spark.range(1).select(F.lit(version).alias("version")).write.mode("errorifexists").parquet(
        version_path(table_path, version, "_commit")
    )
    return version


def write_batch(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows in a fresh attempt folder.

    A batch that is replayed after a crash is written again, since Spark needs it
    to run for its state; readers take one attempt of each batch.
    """
    folder = f"{root.rstrip('/')}/batch={batch_id}"
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """One committed attempt of every batch under ``root`` (optionally only batches < ``before``).

    Committed attempts are found with one glob over their markers, however
    many batches there are. The ``batch`` number comes back as a column.
    """
    chosen: dict[int, str] = {}
    for attempt in _glob_parents(spark, f"{root.rstrip('/')}/batch=*/attempt=*/_SUCCESS", 1):
        batch_name = attempt.rstrip("/").rsplit("/", 2)[-2]
        if not batch_name[6:].isdigit():
            continue
        batch = int(batch_name[6:])
        if before is not None and batch >= before:
            continue
        chosen.setdefault(batch, attempt)
    paths = [chosen[b] for b in sorted(chosen)]
    if not paths:
        return spark.createDataFrame([], f"{schema}, batch bigint")
    df = spark.read.option("basePath", root).parquet(*paths)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return df.select(*cols, F.col("batch").cast("bigint").alias("batch"))
