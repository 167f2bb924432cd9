"""Quartiles per movie from small stored summaries, one for each rating file and movie.

A summary is a KLL sketch: it keeps a sample of the values from which the rank of
each is known within a small error, and two sketches merge into one for both. New
files add their summaries to the table, and no earlier file is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest
from reelstats.streaming import store

# Size of a sketch. Ranks are off by less than 0.2% in nearly all cases.
SKETCH_SIZE = 3200
SHARES = (0.25, 0.5, 0.75)
SCHEMA = "file string, movie_id string, n_ratings bigint, ratings binary, n_dated bigint, dates binary"


def file_summaries(ratings: DataFrame) -> DataFrame:
    """Counts and sketches of the ratings and timestamps of each file and movie."""
    return ratings.groupBy("file", "movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.kll_sketch_agg_double("rating", SKETCH_SIZE).alias("ratings"),
        F.count("ts").alias("n_dated"), F.kll_sketch_agg_bigint("ts", SKETCH_SIZE).alias("dates"),
    )


def add_rating_files(spark: SparkSession, table_path: str, lines: DataFrame, batch_id: int) -> None:
    """Store the summaries of whole rating files; those that an earlier batch has are skipped.

    Batches are numbered by the caller. One that failed half-way can be repeated under its number.
    """
    known = store.read_batches(spark, table_path, SCHEMA, before=batch_id).select("file").distinct()
    summaries = file_summaries(ingest.ingest_ratings(lines.join(known, "file", "left_anti")))
    store.write_batch(spark, summaries, table_path, batch_id)


def read_rating_quartiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Approximate quartiles of each movie's ratings and timestamps, from the stored summaries alone."""
    merged = store.read_batches(spark, table_path, SCHEMA).groupBy("movie_id").agg(
        F.sum("n_ratings").alias("n_ratings"), F.kll_merge_agg_double("ratings", SKETCH_SIZE).alias("ratings"),
        F.sum("n_dated").alias("n_dated"), F.kll_merge_agg_bigint(F.when(F.col("n_dated") > 0, F.col("dates")), SKETCH_SIZE).alias("dates"),
    )
    shares = F.array(*[F.lit(share) for share in SHARES])
    found = merged.select(
        "movie_id", "n_ratings", F.kll_sketch_get_quantile_double("ratings", shares).alias("rating"),
        F.when(F.col("n_dated") > 0, F.kll_sketch_get_quantile_bigint("dates", shares)).alias("ts"),
    )
    columns = [F.get(name, F.lit(i)).alias(f"{name}_q{round(100 * share)}") for name in ("rating", "ts") for i, share in enumerate(SHARES)]
    return found.select("movie_id", "n_ratings", *columns)
