"""Read raw delimited files as line tables: ``file``, ``line_no``, ``value``.

Two physical forms are accepted. A *line table* is Parquet with those three
columns (``pair_lines`` adds ``dir``); it is read as is, so filters on ``file``
or ``dir`` are pushed into the scan. *Text files* are read with Spark's text
source (LF or CRLF, globs, directories) and numbered without gathering a file
in one task: each input split is numbered locally, the splits of a file are
given offsets from a small per-split count table, and the offsets are joined
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "file string, line_no bigint, value string"
# Stored schema of each line table; giving it skips reading Parquet footers to infer it.
LINE_TABLE_SCHEMAS = {
    "rating_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "user_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "pair_lines": f"dir string, {LINE_SCHEMA}",
}


def read_line_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A Parquet line table, read as it is stored."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def read_text_lines(spark: SparkSession, paths: str | list[str], numbered: bool = True, below: bool = False) -> DataFrame:
    """Text files as (file, line_no, value); line_no is 1-based within each file.

    Numbering reads the files twice. Where the order of lines doesn't matter,
    ``numbered=False`` leaves ``line_no`` null and reads them once.

    ``file`` is the whole path, so files of the same name in two folders differ.
    With ``below``, files in folders at any depth are read too.

    Numbering works split by split. The position of a line inside its input
    split comes from ``monotonically_increasing_id`` (partition index and row
    index within the partition); a file scan splits the same listing the same
    way every time, so a recomputed partition gets the same positions. A small
    per-split table (line count and first position per split) gives each
    split its offset within its file via a running sum over the file's splits,
    and is joined back. Spark broadcasts it if it is small.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", below)
    if not numbered:
        return reader.text(paths).select(
            F.col("_metadata.file_path").alias("file"), F.lit(None).cast("bigint").alias("line_no"), "value"
        )
    raw = reader.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    splits = raw.groupBy("_path", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return raw.join(offsets, ["_path", "_split"], "inner").select(
        F.col("_path").alias("file"),
        (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).alias("line_no"),
        "value",
    )


def load_lines(spark: SparkSession, path: str | list[str], numbered: bool = True) -> DataFrame:
    """A line table from Parquet (paths ending in .parquet) or from text files (``numbered`` or not)."""
    paths = [path] if isinstance(path, str) else list(path)
    if all(p.rstrip("/").endswith(".parquet") for p in paths):
        return spark.read.parquet(*paths)
    return read_text_lines(spark, paths, numbered)


def tables_in(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The line table ``name`` stored as ``<folder>/<name>.parquet``."""
    return read_line_table(spark, f"{folder.rstrip('/')}/{name}.parquet", LINE_TABLE_SCHEMAS.get(name))


def read_text_folder(spark: SparkSession, root: str, numbered: bool = True) -> DataFrame:
    """The lines of every text file below ``root``, with ``file`` as the path from there.

    Lines end at LF, CR or CRLF; a byte order mark at the start of a file is
    dropped, and an empty file has no lines.
    """
    lines = read_text_lines(spark, root, numbered, below=True)
    # Paths come as URIs, in which a plus sign is one.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return lines.withColumn("file", F.substring_index(path, f"/{root.strip('/').rsplit('/', 1)[-1]}/", -1))


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """The lines of files that lie directly in a folder of this name."""
    return lines.where(F.element_at(F.split(F.concat(F.lit("/"), F.col("file")), "/"), -2) == kind)
