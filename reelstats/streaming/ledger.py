"""Which lines of which files a stored table already has.

A ledger row stands for 64 consecutive lines of a file: ``lines`` has a bit for
each one taken. So a file may arrive in parts, in any order and more than once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_SCHEMA = "file string, chunk bigint, lines bigint"


def _chunk():
    return F.expr("line_no div 64").alias("chunk")


def compare(lines: DataFrame, known: DataFrame) -> DataFrame:
    """For each chunk of a batch: the lines that are new (``lines``) and those that the ledger ``known`` has (``taken``).

    ``n`` counts the rows, repeated lines each, and ``found`` has all lines of
    the batch. The result is small beside the batch and kept until the caller
    unpersists it. Only the ledger rows of the batch's own files are read; a
    batch has few files.
    """
    files = [row.file for row in lines.select("file").distinct().collect()]
    known = known.where(F.col("file").isin(files)).groupBy("file", "chunk").agg(F.bit_or("lines").alias("taken"))
    bit = F.expr("shiftleft(1L, cast(line_no % 64 as int))")
    chunks = lines.select("file", _chunk(), bit.alias("bit")).groupBy("file", "chunk").agg(
        F.bit_or("bit").alias("found"), F.count(F.lit(1)).alias("n"))
    compared = chunks.join(known, ["file", "chunk"], "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
    return compared.withColumn("lines", F.expr("found & ~taken")).persist(StorageLevel.MEMORY_AND_DISK)


def taken_lines(compared: DataFrame) -> DataFrame:
    """Ledger rows for the new lines of a batch."""
    return compared.where("coalesce(lines, 1) <> 0").select("file", "chunk", "lines")


def new_lines(lines: DataFrame, compared: DataFrame, once: bool = False) -> DataFrame:
    """The lines of a batch that the ledger doesn't have; with ``once``, a repeated line comes once.

    Chunks that are new as a whole pass as they are read. Only the lines of the
    others are looked up one by one.
    """
    mixed = F.expr("found & taken") != 0
    if once:
        mixed = mixed | (F.col("n") > F.coalesce(F.bit_count("found"), F.lit(0)))
    mixed = compared.where(F.coalesce(mixed, F.lit(False))).select(F.col("file").alias("_file"), F.col("chunk").alias("_chunk"), "taken")
    if mixed.isEmpty():
        return lines
    same = F.col("file").eqNullSafe(F.col("_file")) & F.expr("line_no div 64").eqNullSafe(F.col("_chunk"))
    is_taken = F.expr("shiftrightunsigned(taken, cast(line_no % 64 as int)) & 1") == 1
    rest = lines.join(mixed, same).where(~F.coalesce(is_taken, F.lit(False))).select(lines.columns)
    if once:
        rest = rest.dropDuplicates(["file", "line_no"])
    return lines.join(mixed, same, "left_anti").unionByName(rest)
