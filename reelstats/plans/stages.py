"""Restart a two-stage job at its second stage from saved key/value pairs.

The first stage of the per-genre, by-gender and age-band jobs saved
tab-separated pairs; these plans read that stage folder (the ``dir`` column of
``pair_lines``, pushed into the scan as a filter) instead of the rating files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.bands import AGE_BAND_COLUMNS, age_group
from reelstats.functions.text import DECIMAL_NUMBER, INTEGER_NUMBER, trim_control
from reelstats.operators import ingest, stats
from reelstats.plans.tables import LineTables


def _stage_pairs(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    lines = LineTables(spark, folder).lines("pair_lines").where(F.col("dir") == stage)
    return ingest.ingest_key_values(lines)


def _finite(text) -> "F.Column":
    number = text.try_cast("double")
    return text.rlike(DECIMAL_NUMBER) & ~F.isnan(number) & (F.abs(number) != float("inf"))


def genre_stats_from_pairs(pairs: DataFrame) -> DataFrame:
    """Mean and count per genre key over pairs whose value is a finite number."""
    kept = pairs.where(_finite(F.col("value")))
    return kept.groupBy(F.col("key").alias("genre")).agg(
        F.avg(F.col("value").try_cast("double")).alias("avg_rating"),
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
    )


def _split_colon(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Pairs whose value has a colon, split at the first one into two trimmed texts."""
    split = pairs.select(F.col("key").alias("movie_id"), F.split(F.col("value"), ":", 2).alias("_p"))
    fields = split.select(
        "movie_id", F.size("_p").alias("_n"),
        trim_control(F.get(F.col("_p"), 0)).alias(left), trim_control(F.get(F.col("_p"), 1)).alias(right),
    )
    return ingest.rows_where(fields, F.col("_n") == 2, ["movie_id", left, right])


def gender_stats_from_pairs(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    split = _split_colon(pairs, "gender", "rating_text").where(_finite(F.col("rating_text")))
    ratings = split.select("movie_id", "gender", F.col("rating_text").try_cast("double").alias("rating"))
    g = F.upper(F.col("gender"))
    totals = ratings.groupBy("movie_id").agg(
        *[F.avg(F.when(g == v, F.col("rating"))).alias(f"avg_{v}") for v in stats.GENDERS]
    )
    return stats.lookup_titles(totals, movies).select(
        "movie_id", "title",
        F.coalesce(F.col("avg_M"), F.lit(0.0)).alias("male_avg"),
        F.coalesce(F.col("avg_F"), F.lit(0.0)).alias("female_avg"),
    )


def age_group_stats_from_pairs(pairs: DataFrame, movies: DataFrame) -> DataFrame:
    split = _split_colon(pairs, "rating_text", "age_text").where(
        _finite(F.col("rating_text")) & F.col("age_text").rlike(INTEGER_NUMBER)
    )
    ratings = split.select(
        "movie_id",
        F.col("rating_text").try_cast("double").alias("rating"),
        F.col("age_text").try_cast("decimal(38,0)").alias("age"),
    ).where(F.col("age").isNotNull())
    band = age_group(F.col("age"))
    totals = ratings.groupBy("movie_id").agg(
        *[F.avg(F.when(band == label, F.col("rating"))).alias(name) for label, name in AGE_BAND_COLUMNS.items()]
    )
    joined = movies.select("movie_id", "title").join(totals, "movie_id", "left")
    return joined.select(
        "movie_id", "title", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in AGE_BAND_COLUMNS.values()]
    )


def genre_stats_from_stage(spark: SparkSession, folder: str) -> DataFrame:
    return genre_stats_from_pairs(_stage_pairs(spark, folder, "stage_genre"))


def gender_stats_from_stage(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return gender_stats_from_pairs(_stage_pairs(spark, folder, "stage_gender"), t.movies())


def age_group_stats_from_stage(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return age_group_stats_from_pairs(_stage_pairs(spark, folder, "stage_age"), t.movies())
