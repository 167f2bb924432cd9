"""Render typed results as report ``key`` and ``value`` strings.

Means are printed with two decimals, rounded half up from the exact mean (the
exact decimal sum over the count), never from a rounded double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.bands import DEFAULT_AGE_BOUNDS, band_columns
from reelstats.functions.numbers import mean_half_up

SUMMARY_RULE = "-" * 57


def report_movie_stats(stats_full: DataFrame, style: str = "long") -> DataFrame:
    """Per-movie lines from ``movie_rating_stats_full``: ``title: `` and the average.

    ``long`` is a tab then ``AverageRating: X.XX (Total ratings: N)``;
    ``short`` is ``X.XX (N)``. A movie without ratings prints NaN.
    """
    avg = mean_half_up("sum_exact", "n_ratings", "avg_rating", empty="NaN")
    n = F.col("n_ratings").cast("string")
    if style == "long":
        value = F.concat(F.lit("\tAverageRating: "), avg, F.lit(" (Total ratings: "), n, F.lit(")"))
    elif style == "short":
        value = F.concat(avg, F.lit(" ("), n, F.lit(")"))
    else:
        raise ValueError(f"style must be 'long' or 'short', not {style!r}")
    return stats_full.select("movie_id", F.concat(F.col("title"), F.lit(": ")).alias("key"), value.alias("value"))


def report_top_movie(top_full: DataFrame, min_ratings: int = 5) -> DataFrame:
    """The two summary lines for the best movie (``top_full`` has 0 or 1 row).

    A global aggregate always yields one row, so the "no movie" sentence
    appears even when there is no candidate.
    """
    name = F.when(F.col("title") == "", F.col("movie_id")).otherwise(F.col("title"))
    sentence = F.concat(
        name,
        F.lit(" is the highest rated movie with an average rating of "),
        mean_half_up("sum_exact", "n_ratings", "avg_rating"),
        F.lit(f" among movies with at least {min_ratings} ratings."),
    )
    summary = F.coalesce(F.col("s"), F.lit(f"No movie has at least {min_ratings} ratings."))
    # Both lines come from the one aggregate row, so the best movie is found once.
    return top_full.select(sentence.alias("s")).agg(F.first("s").alias("s")).select(
        F.inline(F.array(
            F.struct(F.lit(1).cast("bigint").alias("pos"), F.lit("").alias("key"), F.lit(SUMMARY_RULE).alias("value")),
            F.struct(F.lit(2).cast("bigint").alias("pos"), F.lit("Summary:").alias("key"), summary.alias("value")),
        ))
    )


def report_genres(genre_full: DataFrame) -> DataFrame:
    value = F.concat(
        F.lit("Avg: "), mean_half_up("sum_exact", "n_ratings", "avg_rating"),
        F.lit(" (Count: "), F.col("n_ratings").cast("string"), F.lit(")"),
    )
    return genre_full.select(F.col("genre").alias("key"), value.alias("value"))


def report_gender(gender_full: DataFrame) -> DataFrame:
    value = F.concat(
        F.lit("Male: "), mean_half_up("exact_m", "n_m", "male_avg"),
        F.lit(", Female: "), mean_half_up("exact_f", "n_f", "female_avg"),
    )
    return gender_full.select("movie_id", F.col("title").alias("key"), value.alias("value"))


def report_age_groups(age_full: DataFrame, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    """``0-18: A, 18-35: B, 35-50: C, 50+: D`` per movie, 0.00 for an empty band."""
    pieces = []
    for i, (label, name) in enumerate(band_columns(bounds).items()):
        band = name[4:]
        pieces += [F.lit(("" if i == 0 else ", ") + f"{label}: "), mean_half_up(f"exact_{band}", f"n_{band}", name)]
    return age_full.select("movie_id", F.col("title").alias("key"), F.concat(*pieces).alias("value"))
