"""Rating analyses: per movie, per genre and by rater demographics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.operators import raters, stats, tastes
from reelstats.plans.tables import LineTables
from reelstats.session import work_path


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean (of 2-decimal ratings) and count for every movie id in ratings or catalogue."""
    t = LineTables(spark, folder)
    return stats.movie_rating_stats(t.ratings(), t.movies())


def top_rated_movie(spark: SparkSession, folder: str, min_ratings: int = 5) -> DataFrame:
    """The best-rated movie among those with at least ``min_ratings`` ratings."""
    t = LineTables(spark, folder)
    return stats.top_rated_movie(t.ratings(), t.movies(), min_ratings)


def top_k_rated_movies(spark: SparkSession, folder: str, k: int = 10, min_ratings: int = 5) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.top_k_rated_movies(t.ratings(), t.movies(), k, min_ratings)


def movies_with_min_ratings(spark: SparkSession, folder: str, min_ratings: int = 5) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.movies_with_min_ratings(t.ratings(), t.movies(), min_ratings)


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count per genre entry; a rating counts once per entry of its movie."""
    t = LineTables(spark, folder)
    return stats.genre_rating_stats(t.ratings(), t.movies())


def movie_ratings_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female means per movie over ratings by known users."""
    t = LineTables(spark, folder)
    return stats.movie_ratings_by_gender(t.ratings(), t.users(), t.movies())


def movie_ratings_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Four age-band means per catalogue movie, 0.0 for an empty band."""
    t = LineTables(spark, folder)
    return stats.movie_ratings_by_age_group(t.ratings(), t.users(), t.movies())


def genre_gender_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.genre_gender_rating_stats(t.ratings(), t.movies(), t.users())


def genre_age_group_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.genre_age_group_rating_stats(t.ratings(), t.movies(), t.users())


def gender_age_group_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.gender_age_group_rating_stats(t.ratings(), t.users())


def movie_gender_age_group_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.movie_gender_age_group_stats(t.ratings(), t.users())


def top_rated_movie_per_genre(spark: SparkSession, folder: str, min_ratings: int = 5) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.top_rated_movie_per_genre(t.ratings(), t.movies(), min_ratings)


def gender_gap_movies(spark: SparkSession, folder: str, min_each: int = 5) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.gender_gap_movies(t.ratings(), t.users(), t.movies(), min_each)


def genre_catalogue_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.genre_catalogue_counts(LineTables(spark, folder).movies())


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_genres(LineTables(spark, folder).movies())


def user_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_age_groups(LineTables(spark, folder).users())


def ratings_with_known_users(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.ratings_with_known_users(t.ratings(), t.users())


def ratings_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.ratings_with_genres(t.ratings(), t.movies())


def write_rating_facts(spark: SparkSession, folder: str, output_path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the denormalised rating table as Parquet and return it as read back."""
    t = LineTables(spark, folder)
    stats.rating_facts(t.ratings(), t.movies(), t.users()).write.mode(mode).parquet(output_path)
    return spark.read.parquet(output_path)


def rating_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The denormalised rating table, written under the session's checkpoint folder."""
    return write_rating_facts(spark, folder, work_path(spark, "rating_facts"))


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.rating_value_counts(LineTables(spark, folder).ratings())


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.user_rating_stats(LineTables(spark, folder).ratings())


def movie_ratings_by_gender_value(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.movie_ratings_by_gender_value(t.ratings(), t.users())


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return stats.movie_rating_histogram(LineTables(spark, folder).ratings())


def repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return stats.repeated_rating_lines(LineTables(spark, folder).ratings())


def unknown_movie_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.unknown_key_ratings(t.ratings(), t.movies(), "movie_id")


def unknown_user_ratings(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.unknown_key_ratings(t.ratings(), t.users(), "user_id")


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    t = LineTables(spark, folder)
    return stats.unrated_movies(t.ratings(), t.movies())


def shared_titles(spark: SparkSession, folder: str) -> DataFrame:
    return stats.shared_titles(LineTables(spark, folder).movies())


def release_year_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of ratings per release year taken from catalogue titles."""
    t = LineTables(spark, folder)
    return stats.release_year_rating_stats(t.ratings(), t.movies())


def monthly_rating_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Number and mean of ratings per calendar month of their timestamp."""
    return stats.monthly_rating_activity(LineTables(spark, folder).ratings())


def late_rating_lines(spark: SparkSession, folder: str, max_delay_days: float = 7.0) -> DataFrame:
    """Ratings more than a week older than both neighbouring lines of their file."""
    return stats.late_rating_lines(LineTables(spark, folder).ratings(), max_delay_days)


def rater_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Raters by month of first rating, and how many of them rated in each later month."""
    return raters.rater_retention(LineTables(spark, folder).ratings())


def rating_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each rater's spells of activity, parted by pauses of more than 30 days."""
    return raters.rating_sessions(LineTables(spark, folder).ratings())


def rater_adjusted_movie_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Movie scores corrected for how generous or harsh their raters are."""
    t = LineTables(spark, folder)
    return tastes.rater_adjusted_movie_scores(t.ratings(), t.movies())


def rating_history_features(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Write each rating with what earlier ratings say about its user and movie, as a table."""
    path = output_path or work_path(spark, "rating_history_features")
    raters.rating_history_features(LineTables(spark, folder).ratings()).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
