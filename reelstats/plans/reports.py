"""Report lines, and whole jobs that read line files and write report text."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ingest, reports, stats, words
from reelstats.plans.tables import LineTables
from reelstats.session import work_path
from reelstats.sources.lines import load_lines
from reelstats.sources.reports import check_output, write_report


def _top_full(stats_full: DataFrame, min_ratings: int) -> DataFrame:
    return stats.top_by(stats.min_support(stats_full, min_ratings), "avg_rating", "movie_id", 1)


def report_movie_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return reports.report_movie_stats(stats.movie_rating_stats_full(t.ratings(), t.movies()), "long")


def report_movie_stats_short(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return reports.report_movie_stats(stats.movie_rating_stats_full(t.ratings(), t.movies()), "short")


def report_top_movie(spark: SparkSession, folder: str, min_ratings: int = 5) -> DataFrame:
    t = LineTables(spark, folder)
    full = stats.movie_rating_stats_full(t.ratings(), t.movies())
    return reports.report_top_movie(_top_full(full, min_ratings), min_ratings)


def report_genres(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return reports.report_genres(stats.genre_rating_stats_full(t.ratings(), t.movies()))


def report_gender(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return reports.report_gender(stats.movie_ratings_by_gender_full(t.ratings(), t.users(), t.movies()))


def report_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return reports.report_age_groups(stats.movie_ratings_by_age_group_full(t.ratings(), t.users(), t.movies()))


# ------------------------------------------------------------- whole jobs
#
# Each job takes input paths (Parquet line tables or text files) and an output
# folder, refuses a folder it may not write before any work, writes
# key<TAB>value lines in order and returns the rows it wrote as a plan over its
# inputs. Nothing else is left behind.

def run_movie_rating_report(
    spark: SparkSession, ratings_path, movies_path, output_path: str, min_ratings: int = 5
) -> DataFrame:
    """Per-movie average lines in movie_id order, then the two summary lines.

    Refuses to overwrite an existing output folder.
    """
    check_output(spark, output_path)
    ratings = ingest.ingest_ratings(load_lines(spark, ratings_path, numbered=False))
    movies = ingest.ingest_movies(load_lines(spark, movies_path))
    # The per-movie statistics feed both the movie lines and the summary; kept
    # while the report is written (one row per movie), they parse the ratings once.
    full = stats.movie_rating_stats_full(ratings, movies).persist(StorageLevel.MEMORY_AND_DISK)
    movie_rows = reports.report_movie_stats(full, "long").select(
        F.lit("movie").alias("section"), F.col("movie_id").alias("sort_key"), "key", "value"
    )
    summary = reports.report_top_movie(_top_full(full, min_ratings), min_ratings).select(
        F.lit("summary").alias("section"), F.col("pos").cast("string").alias("sort_key"), "key", "value"
    )
    rows = movie_rows.unionByName(summary)
    try:
        write_report(rows, output_path, ["section", "sort_key"])
    finally:
        full.unpersist()
    return rows


def run_genre_rating_report(
    spark: SparkSession, ratings_path, movies_path, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """One line per genre in genre order.

    ``mode="overwrite"`` replaces an existing output folder; it must be asked
    for, the default refuses one.
    """
    check_output(spark, output_path, mode)
    ratings = ingest.ingest_ratings(load_lines(spark, ratings_path, numbered=False))
    movies = ingest.ingest_movies(load_lines(spark, movies_path))
    rows = reports.report_genres(stats.genre_rating_stats_full(ratings, movies)).select(
        F.col("key").alias("sort_key"), "key", "value"
    )
    write_report(rows, output_path, ["sort_key"], mode)
    return rows


def run_gender_rating_report(
    spark: SparkSession, ratings_path, users_path, movies_path, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Male and female averages per movie in movie_id order (``mode`` as for the genre report)."""
    check_output(spark, output_path, mode)
    ratings = ingest.ingest_ratings(load_lines(spark, ratings_path, numbered=False))
    users = ingest.ingest_users(load_lines(spark, users_path))
    movies = ingest.ingest_movies(load_lines(spark, movies_path))
    full = stats.movie_ratings_by_gender_full(ratings, users, movies)
    rows = reports.report_gender(full).select(F.col("movie_id").alias("sort_key"), "key", "value")
    write_report(rows, output_path, ["sort_key"], mode)
    return rows


def run_age_group_rating_report(
    spark: SparkSession, ratings_path, movies_path, users_path, output_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Four age-band averages per catalogue movie in movie_id order (``mode`` as for the genre report)."""
    check_output(spark, output_path, mode)
    ratings = ingest.ingest_ratings(load_lines(spark, ratings_path, numbered=False))
    movies = ingest.ingest_movies(load_lines(spark, movies_path))
    users = ingest.ingest_users(load_lines(spark, users_path))
    full = stats.movie_ratings_by_age_group_full(ratings, users, movies)
    rows = reports.report_age_groups(full).select(F.col("movie_id").alias("sort_key"), "key", "value")
    write_report(rows, output_path, ["sort_key"], mode)
    return rows


def run_word_count(spark: SparkSession, text_path, output_path: str) -> DataFrame:
    """word<TAB>count lines in byte order of word; refuses an existing output folder."""
    check_output(spark, output_path)
    counts = words.word_count(load_lines(spark, text_path, numbered=False))
    rows = counts.select("word", "n", F.col("word").alias("key"), F.col("n").cast("string").alias("value"))
    write_report(rows, output_path, ["word"])
    return counts


def _line_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def movie_rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_movie_rating_report(
        spark, _line_path(folder, "rating_lines"), _line_path(folder, "movie_lines"),
        work_path(spark, "movie_rating_report"),
    )


def genre_rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_genre_rating_report(
        spark, _line_path(folder, "rating_lines"), _line_path(folder, "movie_lines"),
        work_path(spark, "genre_rating_report"), mode="overwrite",
    )


def gender_rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_gender_rating_report(
        spark, _line_path(folder, "rating_lines"), _line_path(folder, "user_lines"),
        _line_path(folder, "movie_lines"), work_path(spark, "gender_rating_report"), mode="overwrite",
    )


def age_group_rating_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_age_group_rating_report(
        spark, _line_path(folder, "rating_lines"), _line_path(folder, "movie_lines"),
        _line_path(folder, "user_lines"), work_path(spark, "age_group_rating_report"), mode="overwrite",
    )


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_word_count(spark, _line_path(folder, "text_lines"), work_path(spark, "word_count"))
