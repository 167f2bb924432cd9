"""Rating statistics per movie, genre and rater demographics.

Design rules used throughout:

* Aggregate before joining. Ratings are reduced to one row per movie (or per
  user) before they meet a dimension, so the joins see small inputs and a hot
  movie is collapsed by the partial aggregate on the map side.
* Joins are plain equi-joins; Spark's adaptive execution turns a join into a
  broadcast only when the runtime size of a side is below the configured
  threshold, and splits skewed partitions otherwise.
* Means are returned unrounded as doubles. Exact decimal sums travel in
  ``sum_exact`` style columns so reports can round the exact rational mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.bands import DEFAULT_AGE_BOUNDS, age_group, band_columns
from reelstats.functions.numbers import exact_mean, exact_sum, sum_of_sums
from reelstats.functions.text import trim_control

MOVIE_STATS_COLUMNS = ["movie_id", "title", "avg_rating", "n_ratings"]
GENDERS = ("M", "F")


def _mean(sum_col: str, n_col: str) -> Column:
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


# ---------------------------------------------------------------- per movie

def rating_totals(ratings: DataFrame, keys: list[str], rounded: bool = False) -> DataFrame:
    """Count, double sum and exact sum of ratings per key.

    With ``rounded`` each rating is first rounded half up to two decimals.
    """
    r = F.round(F.col("rating"), 2) if rounded else F.col("rating")
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(r).alias("sum_rating"),
        exact_sum(r).alias("sum_exact"),
    )


def movie_rating_stats_full(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id in either input: title, mean of 2-decimal ratings, count.

    A full outer match on movie_id. The aggregate is already hash-partitioned
    on movie_id, and so is the catalogue after its one-row-per-id step, so the
    join adds no exchange of the ratings.
    """
    return movie_stats_from_totals(rating_totals(ratings, ["movie_id"], rounded=True), movies)


def movie_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    joined = totals.join(movies.select("movie_id", "title"), "movie_id", "full")
    return joined.select(
        "movie_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.when(F.col("n_ratings") > 0, exact_mean("sum_exact", "sum_rating", "n_ratings")).alias("avg_rating"),
        F.coalesce(F.col("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        "sum_exact",
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return movie_rating_stats_full(ratings, movies).select(*MOVIE_STATS_COLUMNS)


def min_support(stats: DataFrame, min_ratings: int = 5) -> DataFrame:
    return stats.where(F.col("n_ratings") >= min_ratings)


def top_by(df: DataFrame, metric: str, tie_key: str, k: int = 1) -> DataFrame:
    """The k rows with the greatest metric, ties to the smallest tie_key.

    Planned as a take-ordered (per-partition top k, then a merge of k rows per
    partition), never as a global sort.
    """
    return df.orderBy(F.col(metric).desc(), F.col(tie_key).asc()).limit(k)


def with_rank(top: DataFrame, metric: str, tie_key: str) -> DataFrame:
    """Number the rows of an already-limited top-k result from 1."""
    w = Window.orderBy(F.col(metric).desc(), F.col(tie_key).asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), *top.columns)


def top_rated_movie(ratings, movies, min_ratings: int = 5) -> DataFrame:
    stats = min_support(movie_rating_stats(ratings, movies), min_ratings)
    return top_by(stats, "avg_rating", "movie_id", 1)


def top_k_rated_movies(ratings, movies, k: int = 10, min_ratings: int = 5) -> DataFrame:
    stats = min_support(movie_rating_stats(ratings, movies), min_ratings)
    return with_rank(top_by(stats, "avg_rating", "movie_id", k), "avg_rating", "movie_id")


def movies_with_min_ratings(ratings, movies, min_ratings: int = 5) -> DataFrame:
    return min_support(movie_rating_stats(ratings, movies), min_ratings)


# ------------------------------------------------------------------- genres

def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre entry: split at |, trimmed, empties dropped, repeats kept."""
    entries = movies.select("movie_id", F.explode(F.split(F.col("genres"), "[|]")).alias("_g"))
    trimmed = entries.select("movie_id", trim_control(F.col("_g")).alias("genre"))
    return trimmed.where(F.col("genre") != "")


def genre_rating_stats_full(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count per genre entry, each rating counting once per entry.

    Ratings are first reduced to per-movie totals, then joined to the genre
    entries, so only one row per (movie, entry) reaches the genre shuffle.
    """
    return genre_stats_from_totals(rating_totals(ratings, ["movie_id"]), movies)


def genre_stats_from_totals(per_movie: DataFrame, movies: DataFrame) -> DataFrame:
    pairs = per_movie.join(movie_genres(movies), "movie_id", "inner")
    return (
        pairs.groupBy("genre")
        .agg(
            F.sum("sum_rating").alias("sum_rating"),
            F.sum("n_ratings").alias("n_ratings"),
            sum_of_sums("sum_exact").alias("sum_exact"),
        )
        .select(
            "genre",
            (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
            F.col("n_ratings").cast("bigint").alias("n_ratings"),
            "sum_exact",
        )
    )


def genre_rating_stats(ratings, movies) -> DataFrame:
    return genre_rating_stats_full(ratings, movies).select("genre", "avg_rating", "n_ratings")


def genre_catalogue_counts(movies: DataFrame) -> DataFrame:
    return (
        movie_genres(movies).dropDuplicates(["movie_id", "genre"])
        .groupBy("genre").agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"))
    )


def top_rated_movie_per_genre(ratings, movies, min_ratings: int = 5) -> DataFrame:
    """Best candidate per genre: greatest mean, ties to the smallest movie_id.

    ``min_by`` over (-mean, movie_id) is a partial aggregate, so a genre with
    very many movies never gathers them in one task.
    """
    stats = min_support(movie_rating_stats(ratings, movies), min_ratings)
    entries = movie_genres(movies).dropDuplicates(["movie_id", "genre"])
    cand = stats.join(entries, "movie_id", "inner")
    best = cand.groupBy("genre").agg(
        F.min_by(
            F.struct("movie_id", "title", "avg_rating", "n_ratings"),
            F.struct((-F.col("avg_rating")).alias("neg"), F.col("movie_id")),
        ).alias("b")
    )
    return best.select("genre", "b.movie_id", "b.title", "b.avg_rating", "b.n_ratings")


# ------------------------------------------------------------- demographics

def ratings_with_known_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return ratings.join(users.select("user_id", "gender", "age"), "user_id", "inner").select(
        "file", "line_no", "user_id", "movie_id", "rating", "gender", "age"
    )


def _conditional_totals(cond: Column, suffix: str) -> list[Column]:
    r = F.col("rating")
    return [
        F.count(F.when(cond, F.lit(1))).alias(f"n_{suffix}"),
        F.sum(F.when(cond, r)).alias(f"sum_{suffix}"),
        exact_sum(F.when(cond, r)).alias(f"exact_{suffix}"),
    ]


def movie_gender_totals(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per movie rated by a known user: count, sum and exact sum for M and F.

    Gender is compared ignoring case; other genders feed no mean but still
    give the movie its row.
    """
    g = F.upper(F.col("gender"))
    joined = ratings.select("user_id", "movie_id", "rating").join(
        users.select("user_id", "gender"), "user_id", "inner"
    )
    aggs = [c for v in GENDERS for c in _conditional_totals(g == v, v.lower())]
    return joined.groupBy("movie_id").agg(*aggs)


def lookup_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach the catalogue title after aggregation; a missing title falls back to the id."""
    return df.join(movies.select("movie_id", "title"), "movie_id", "left").withColumn(
        "title", F.coalesce(F.col("title"), F.col("movie_id"))
    )


def movie_ratings_by_gender_full(ratings, users, movies) -> DataFrame:
    return gender_stats_from_totals(movie_gender_totals(ratings, users), movies)


def gender_stats_from_totals(totals: DataFrame, movies: DataFrame) -> DataFrame:
    return lookup_titles(totals, movies).select(
        "movie_id", "title",
        F.coalesce(_mean("sum_m", "n_m"), F.lit(0.0)).alias("male_avg"),
        F.coalesce(_mean("sum_f", "n_f"), F.lit(0.0)).alias("female_avg"),
        "n_m", "n_f", "exact_m", "exact_f",
    )


def movie_ratings_by_gender(ratings, users, movies) -> DataFrame:
    return movie_ratings_by_gender_full(ratings, users, movies).select(
        "movie_id", "title", "male_avg", "female_avg"
    )


def gender_gap_movies(ratings, users, movies, min_each: int = 5) -> DataFrame:
    full = movie_ratings_by_gender_full(ratings, users, movies).where(
        (F.col("n_m") >= min_each) & (F.col("n_f") >= min_each)
    )
    return full.select(
        "movie_id", "title",
        F.col("n_m").cast("bigint").alias("n_male"),
        F.col("n_f").cast("bigint").alias("n_female"),
        "male_avg", "female_avg",
        (F.col("male_avg") - F.col("female_avg")).alias("gap"),
    )


def movie_ratings_by_gender_value(ratings, users) -> DataFrame:
    joined = ratings.select("user_id", "movie_id", "rating").join(
        users.select("user_id", "gender"), "user_id", "inner"
    )
    return (
        joined.groupBy("movie_id", F.upper(F.col("gender")).alias("gender"))
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).cast("bigint").alias("n_ratings"))
    )


def movie_age_band_totals(ratings: DataFrame, users: DataFrame, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    """Per movie: count, sum and exact sum of ratings in each age band."""
    users_aged = users.where(F.col("age").isNotNull()).select(
        "user_id", age_group(F.col("age"), bounds).alias("age_group")
    )
    joined = ratings.select("user_id", "movie_id", "rating").join(users_aged, "user_id", "inner")
    aggs = [
        c for label, name in band_columns(bounds).items()
        for c in _conditional_totals(F.col("age_group") == label, name[4:])
    ]
    return joined.groupBy("movie_id").agg(*aggs)


def movie_ratings_by_age_group_full(ratings, users, movies, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    """One row per catalogue movie, rated or not, with a mean per age band.

    Also carries each band's count (``n_<band>``) and exact sum
    (``exact_<band>``) for the reports.
    """
    return age_stats_from_totals(movie_age_band_totals(ratings, users, bounds), movies, bounds)


def age_stats_from_totals(totals: DataFrame, movies: DataFrame, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    joined = movies.select("movie_id", "title").join(totals, "movie_id", "left")
    names = list(band_columns(bounds).values())
    cols = ["movie_id", "title"]
    for name in names:
        band = name[4:]
        cols.append(F.coalesce(_mean(f"sum_{band}", f"n_{band}"), F.lit(0.0)).alias(name))
    for name in names:
        band = name[4:]
        cols += [F.coalesce(F.col(f"n_{band}"), F.lit(0)).alias(f"n_{band}"), F.col(f"exact_{band}")]
    return joined.select(*cols)


def movie_ratings_by_age_group(ratings, users, movies, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    return movie_ratings_by_age_group_full(ratings, users, movies, bounds).select(
        "movie_id", "title", *band_columns(bounds).values()
    )


def movie_profiles(ratings: DataFrame, users: DataFrame, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    """One row per rated movie with the totals that every per-movie and per-genre result needs.

    The ratings are read and shuffled once. ``n_known`` counts those by known
    users; ``rounded_sum`` and ``rounded_exact`` are sums of ratings rounded to
    two decimals.
    """
    known = users.select("user_id", F.upper("gender").alias("gender"), age_group(F.col("age"), bounds).alias("band"), F.lit(True).alias("known"))
    joined = ratings.select("user_id", "movie_id", "rating").join(known, "user_id", "left")
    rating, rounded = F.col("rating"), F.round("rating", 2)
    by_gender = [c for v in GENDERS for c in _conditional_totals(F.col("gender") == v, v.lower())]
    by_band = [c for label, name in band_columns(bounds).items() for c in _conditional_totals(F.col("band") == label, name[4:])]
    return joined.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count("known").alias("n_known"), F.sum(rating).alias("sum_rating"),
        exact_sum(rating).alias("sum_exact"), F.sum(rounded).alias("rounded_sum"), exact_sum(rounded).alias("rounded_exact"), *by_gender, *by_band,
    )


def user_age_groups(users: DataFrame, bounds=DEFAULT_AGE_BOUNDS) -> DataFrame:
    return users.select("user_id", "age", age_group(F.col("age"), bounds).alias("age_group"))


def _demographic_keys(users: DataFrame) -> DataFrame:
    """Known users of gender M or F (ignoring case) and a non-null age."""
    g = F.upper(F.col("gender"))
    return users.where(g.isin(*GENDERS) & F.col("age").isNotNull()).select(
        "user_id", g.alias("gender"), age_group(F.col("age")).alias("age_group")
    )


def _mean_count(sum_col: str = "sum_rating", n_col: str = "n_ratings") -> list[Column]:
    return [
        (F.col(sum_col) / F.col(n_col)).alias("avg_rating"),
        F.col(n_col).cast("bigint").alias("n_ratings"),
    ]


def gender_age_group_rating_stats(ratings, users) -> DataFrame:
    """Mean and count per (gender, age band).

    The group depends only on the user, so ratings are reduced per user first:
    the join then carries one row per rating user instead of one per rating.
    """
    per_user = rating_totals(ratings, ["user_id"])
    joined = per_user.join(_demographic_keys(users), "user_id", "inner")
    return (
        joined.groupBy("gender", "age_group")
        .agg(F.sum("sum_rating").alias("sum_rating"), F.sum("n_ratings").alias("n_ratings"))
        .select("gender", "age_group", *_mean_count())
    )


def movie_gender_age_group_stats(ratings, users) -> DataFrame:
    joined = ratings.select("user_id", "movie_id", "rating").join(_demographic_keys(users), "user_id", "inner")
    return (
        joined.groupBy("movie_id", "gender", "age_group")
        .agg(F.sum("rating").alias("sum_rating"), F.count(F.lit(1)).alias("n_ratings"))
        .select("movie_id", "gender", "age_group", *_mean_count())
    )


def _genre_by_user_attribute(ratings, movies, users_keyed: DataFrame, attr: str) -> DataFrame:
    """Per (genre, attr): reduce ratings per (movie, attr) before the genre entries."""
    joined = ratings.select("user_id", "movie_id", "rating").join(users_keyed, "user_id", "inner")
    per_movie = joined.groupBy("movie_id", attr).agg(
        F.sum("rating").alias("sum_rating"), F.count(F.lit(1)).alias("n_ratings")
    )
    pairs = per_movie.join(movie_genres(movies), "movie_id", "inner")
    return (
        pairs.groupBy("genre", attr)
        .agg(F.sum("sum_rating").alias("sum_rating"), F.sum("n_ratings").alias("n_ratings"))
        .select("genre", attr, *_mean_count())
    )


def genre_gender_rating_stats(ratings, movies, users) -> DataFrame:
    g = F.upper(F.col("gender"))
    keyed = users.where(g.isin(*GENDERS)).select("user_id", g.alias("gender"))
    return _genre_by_user_attribute(ratings, movies, keyed, "gender")


def genre_age_group_rating_stats(ratings, movies, users) -> DataFrame:
    keyed = users.where(F.col("age").isNotNull()).select("user_id", age_group(F.col("age")).alias("age_group"))
    return _genre_by_user_attribute(ratings, movies, keyed, "age_group")


def ratings_with_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return ratings.select("file", "line_no", "movie_id", "rating").join(
        movie_genres(movies), "movie_id", "inner"
    ).select("file", "line_no", "movie_id", "rating", "genre")


def rating_facts(ratings, movies, users) -> DataFrame:
    """Every rating with its movie's title and genres and its user's gender and age."""
    return (
        ratings.join(movies.select("movie_id", "title", "genres"), "movie_id", "left")
        .join(users.select("user_id", "gender", "age"), "user_id", "left")
        .select("file", "line_no", "user_id", "movie_id", "rating", "ts", "title", "genres", "gender", "age")
    )


# ------------------------------------------------------------ simple counts

def rating_value_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).cast("bigint").alias("n_ratings")
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def repeated_rating_lines(ratings: DataFrame) -> DataFrame:
    return (
        ratings.groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


def unknown_key_ratings(ratings: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rating counts per key value missing from a dimension (counted first, then anti-joined)."""
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("n_ratings"))
    return counts.join(dim.select(key), key, "left_anti")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    rated = ratings.select("movie_id").distinct()
    return movies.select("movie_id", "title").join(rated, "movie_id", "left_anti")


def shared_titles(movies: DataFrame) -> DataFrame:
    return (
        movies.groupBy("title").agg(F.count(F.lit(1)).cast("bigint").alias("n_movies"))
        .where(F.col("n_movies") >= 2)
    )


def conflicting_keys(valid: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Keys given by two or more valid lines, and the number of distinct versions."""
    return (
        valid.groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
            F.count_distinct(F.struct(*attrs)).cast("bigint").alias("n_versions"),
        )
        .where(F.col("n_lines") >= 2)
    )


def ratings_per_file(classified_ratings: DataFrame) -> DataFrame:
    return classified_ratings.groupBy("file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).cast("bigint").alias("n_ratings"),
    )


# ------------------------------------------------------------ time and year

# Title suffix " (YYYY)" holding a movie's release year.
TITLE_YEAR = r"\((\d{4})\)$"
# Epoch seconds of 0001-01-01 and 9999-12-31T23:59:59, the range a date can hold.
TS_RANGE = (-62135596800, 253402300799)


def release_year_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count of ratings per release year of the rated catalogue movie.

    The year is the ``(YYYY)`` suffix of the title; movies without one are
    left out. Ratings are reduced per movie before the catalogue join.
    """
    years = movies.select(
        "movie_id", F.regexp_extract(F.col("title"), TITLE_YEAR, 1).alias("_y")
    ).where(F.col("_y") != "").select("movie_id", F.col("_y").cast("int").alias("year"))
    per_movie = rating_totals(ratings, ["movie_id"])
    return (
        per_movie.join(years, "movie_id", "inner")
        .groupBy("year")
        .agg(F.sum("sum_rating").alias("sum_rating"), F.sum("n_ratings").alias("n_ratings"),
             F.count(F.lit(1)).cast("bigint").alias("n_movies"))
        .select("year", *_mean_count(), "n_movies")
    )


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Ratings per calendar month (UTC) of their timestamp, with mean and distinct raters.

    The month comes from whole days since the epoch, so it does not depend on
    the session time zone. Ratings without a usable timestamp are left out.
    """
    ts = F.col("ts")
    dated = ratings.where(ts.between(*TS_RANGE)).select(
        F.date_format(F.date_from_unix_date(F.floor(ts / 86400).cast("int")), "yyyy-MM").alias("month"),
        "rating", "user_id",
    )
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count_distinct("user_id").cast("bigint").alias("n_raters"),
    ).select("month", "n_ratings", "avg_rating", "n_raters")


# Lines per chunk for per-file running values: bounds the rows one window task holds.
CHUNK_LINES = 100_000


def _seconds(later: Column, earlier: Column) -> Column:
    """The difference of two timestamps, as a double since it may be too large for a whole number."""
    return later.cast("double") - earlier.cast("double")


def late_rating_lines(ratings: DataFrame, max_delay_days: float = 7.0, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Ratings more than ``max_delay_days`` older than both neighbouring lines of their file.

    Neighbours are the previous and next dated ratings in line order (one of
    them at the ends of a file). Comparing with both neighbours, not with the
    newest line so far, keeps a copied line with a much later timestamp from
    marking everything after it.

    A file can hold a large share of all lines, so line order is handled in
    chunks of ``chunk_lines`` lines: previous and next come from windows over
    each (file, chunk), which hold a bounded number of rows, and at a chunk's
    edges from the last and first line of the neighbouring chunks, taken from
    a small per-chunk table. Lines without a timestamp are left out.
    """
    dated = ratings.where(F.col("ts").isNotNull()).select(
        "file", "line_no", "user_id", "movie_id", "ts",
        F.floor((F.col("line_no") - 1) / chunk_lines).cast("bigint").alias("_chunk"),
    )
    ends = dated.groupBy("file", "_chunk").agg(
        F.min_by("ts", "line_no").alias("_first"), F.max_by("ts", "line_no").alias("_last")
    )
    by_chunk = Window.partitionBy("file").orderBy("_chunk")
    edges = ends.select(
        "file", "_chunk",
        F.lag("_last").over(by_chunk).alias("_before"), F.lead("_first").over(by_chunk).alias("_after"),
    )
    in_chunk = Window.partitionBy("file", "_chunk").orderBy("line_no")
    local = dated.select(
        "*", F.lag("ts").over(in_chunk).alias("_prev"), F.lead("ts").over(in_chunk).alias("_next")
    )
    joined = local.join(edges, ["file", "_chunk"], "left")
    prev_ts = F.coalesce(F.col("_prev"), F.col("_before"))
    next_ts = F.coalesce(F.col("_next"), F.col("_after"))
    out = joined.select(
        "file", "line_no", "user_id", "movie_id", "ts",
        prev_ts.alias("prev_ts"), next_ts.alias("next_ts"),
        (_seconds(F.least(prev_ts, next_ts), F.col("ts")) / 86400.0).alias("delay_days"),
    )
    limit = max_delay_days * 86400.0
    late = F.coalesce(_seconds(F.col("prev_ts"), F.col("ts")) > limit, F.lit(True)) & F.coalesce(
        _seconds(F.col("next_ts"), F.col("ts")) > limit, F.lit(True)
    ) & (F.col("prev_ts").isNotNull() | F.col("next_ts").isNotNull())
    return out.where(late)
