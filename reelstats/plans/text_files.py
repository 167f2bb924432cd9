"""Analyses that start from a folder of plain text files.

The folder directly above a file tells its kind: ``ratings``, ``movies``,
``users`` or ``notes``. Files in other folders are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest, reports, stats, tastes, words
from reelstats.sources.lines import lines_of_kind, read_text_folder
from reelstats.sources.reports import check_output

# 2023-01-01 00:00 UTC.
HELD_OUT_SINCE = 1_672_531_200


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_ratings(lines_of_kind(read_text_folder(spark, root), "ratings"))


def also_liked_movies(spark: SparkSession, root: str) -> DataFrame:
    """For each movie, the ten others most liked by the same people."""
    return tastes.also_liked_movies(_ratings(spark, root))


def movie_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each viewer, ten movies they haven't rated that match those they like."""
    movies = ingest.ingest_movies(lines_of_kind(read_text_folder(spark, root), "movies"))
    return tastes.movie_recommendations(_ratings(spark, root), movies)


def rating_predictions(spark: SparkSession, root: str, since: int = HELD_OUT_SINCE) -> DataFrame:
    """Ratings given from ``since`` on, each with what earlier ones let expect."""
    return tastes.predict_later_ratings(_ratings(spark, root), since)


def _report_rows(profiles: DataFrame, movies: DataFrame, notes: DataFrame, min_ratings: int) -> DataFrame:
    """Lines of all reports: ``folder``, ``report``, ``sort_key``, ``key`` and ``value``."""
    rounded = profiles.select("movie_id", "n_ratings", F.col("rounded_sum").alias("sum_rating"), F.col("rounded_exact").alias("sum_exact"))
    per_movie = stats.movie_stats_from_totals(rounded, movies)
    best = stats.top_by(stats.min_support(per_movie, min_ratings), "avg_rating", "movie_id", 1)
    by_gender = stats.gender_stats_from_totals(profiles.where("n_known > 0"), movies)
    parts = [
        ("movies", "movies", "movie_id", reports.report_movie_stats(per_movie)),
        ("movies", "summary", "pos", reports.report_top_movie(best, min_ratings)),
        ("genres", "genres", "key", reports.report_genres(stats.genre_stats_from_totals(profiles, movies))),
        ("gender", "gender", "movie_id", reports.report_gender(by_gender)),
        ("age_groups", "age_groups", "movie_id", reports.report_age_groups(stats.age_stats_from_totals(profiles, movies))),
        ("words", "words", "word", words.word_count(notes).select("word", F.col("word").alias("key"), F.col("n").cast("string").alias("value"))),
    ]
    rows = [
        found.select(F.lit(folder).alias("folder"), F.lit(report).alias("report"), F.col(order).cast("string").alias("sort_key"), "key", "value")
        for folder, report, order, found in parts
    ]
    return reduce(DataFrame.unionByName, rows)


def run_all_reports(spark: SparkSession, root: str, output_path: str, min_ratings: int = 5) -> DataFrame:
    """Write every report on the text files below ``root``, and return its lines.

    ``output_path`` must not exist. It gets a folder for each report, with lines
    of key, tab and value in order; the best movie follows the lines of all
    movies. Ratings are parsed and joined with their users once for all reports.
    Nothing else is written.
    """
    check_output(spark, output_path)
    unnumbered = read_text_folder(spark, root, numbered=False)
    numbered = read_text_folder(spark, root)
    ratings = ingest.ingest_ratings(lines_of_kind(unnumbered, "ratings"))
    movies = ingest.ingest_movies(lines_of_kind(numbered, "movies"))
    users = ingest.ingest_users(lines_of_kind(numbered, "users"))
    profiles = stats.movie_profiles(ratings, users).persist(StorageLevel.MEMORY_AND_DISK)
    rows = _report_rows(profiles, movies, lines_of_kind(unnumbered, "notes"), min_ratings)
    try:
        lines = rows.orderBy("folder", "report", "sort_key").select("folder", F.concat("key", F.lit("\t"), "value").alias("value"))
        lines.write.partitionBy("folder").text(output_path)
    finally:
        profiles.unpersist()
    return rows.select("report", "sort_key", "key", "value")
