"""Merge new batches of line files into stored tables.

* Movie totals: per-movie count and sum, increased by each batch. A ledger of
  the lines already merged makes re-applying a batch a no-op, and lets a file
  arrive in parts.
* Movie catalogue and user directory: upserts by id. Every stored row keeps
  the (file, line_no) of the line it came from and a merge keeps the greatest
  one per id, so the later line wins whatever order batches arrive in, and a
  batch merged twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest
from reelstats.streaming import ledger, store

TOTALS_SCHEMA = "movie_id string, n_ratings bigint, sum_rating double"
MOVIE_STORE_SCHEMA = "movie_id string, title string, genres string, file string, line_no bigint"
USER_STORE_SCHEMA = "user_id string, gender string, age int, file string, line_no bigint"


def merge_movie_totals(spark: SparkSession, table_path: str, batch_lines: DataFrame) -> int | None:
    """Add a batch of rating files to the stored per-movie totals.

    Lines already in the ledger are skipped. Returns the new version, or None
    when the batch held no new line.
    """
    applied = store.read_part(spark, table_path, "applied", ledger.LEDGER_SCHEMA)
    compared = ledger.compare(batch_lines, applied)
    taken = ledger.taken_lines(compared)
    if taken.isEmpty():
        compared.unpersist()
        return None
    ratings = ingest.ingest_ratings(ledger.new_lines(batch_lines, compared))
    delta = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_new"), F.sum("rating").alias("sum_new")
    )
    current = store.read_part(spark, table_path, "totals", TOTALS_SCHEMA)
    merged = current.join(delta, "movie_id", "full").select(
        "movie_id",
        (F.coalesce("n_ratings", F.lit(0)) + F.coalesce("n_new", F.lit(0))).cast("bigint").alias("n_ratings"),
        (F.coalesce("sum_rating", F.lit(0.0)) + F.coalesce("sum_new", F.lit(0.0))).alias("sum_rating"),
    )
    version = store.commit(spark, table_path, {"totals": merged, "applied": applied.unionByName(taken)})
    compared.unpersist()
    return version


def read_movie_totals(spark: SparkSession, table_path: str) -> DataFrame:
    totals = store.read_part(spark, table_path, "totals", TOTALS_SCHEMA)
    return totals.select(
        "movie_id", "n_ratings", "sum_rating", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")
    )


def _upsert(spark, table_path: str, valid: DataFrame, key: str, attrs: list[str], schema: str) -> int:
    current = store.read_part(spark, table_path, "rows", schema)
    incoming = valid.select(key, *attrs, "file", "line_no")
    merged = ingest.latest_per_key(current.unionByName(incoming), key, [*attrs, "file", "line_no"])
    return store.commit(spark, table_path, {"rows": merged})


def upsert_movie_lines(spark: SparkSession, table_path: str, batch_lines: DataFrame) -> int:
    """Insert or replace catalogue rows from a batch of movie files."""
    valid = ingest.valid_lines(ingest.classify_movie_lines(batch_lines))
    return _upsert(spark, table_path, valid, "movie_id", ["title", "genres"], MOVIE_STORE_SCHEMA)


def upsert_user_lines(spark: SparkSession, table_path: str, batch_lines: DataFrame) -> int:
    """Insert or replace user rows from a batch of user files."""
    valid = ingest.valid_lines(ingest.classify_user_lines(batch_lines))
    return _upsert(spark, table_path, valid, "user_id", ["gender", "age"], USER_STORE_SCHEMA)


def read_catalogue(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_part(spark, table_path, "rows", MOVIE_STORE_SCHEMA).select("movie_id", "title", "genres")


def read_user_directory(spark: SparkSession, table_path: str) -> DataFrame:
    return store.read_part(spark, table_path, "rows", USER_STORE_SCHEMA).select("user_id", "gender", "age")
