"""What raters like: adjusted scores, movies liked by the same people, predicted ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.session import ensure_checkpoint_dir, work_path

LIKED = 4.0
LIST_LENGTH = 10
MIN_BOTH = 5
# Likes of one user that are paired in one piece of work.
PAIRED_LIKES = 256

# Ratings by which a mean is drawn towards the general one, in the offsets of users and movies.
DAMPING = 3.0
OFFSET_ROUNDS = 5
FACTORS = 8
FACTOR_ROUNDS = 10
FACTOR_PENALTY = 0.1


def starred(ratings: DataFrame) -> DataFrame:
    """Ratings on the scale of half a star to five."""
    return ratings.where(F.col("rating").between(0.5, 5.0))


def _saved(df: DataFrame, name: str) -> DataFrame:
    """The rows from a table in the checkpoint folder, which ends their lineage."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _balanced(rated: DataFrame, rounds: int, damping: float = 0.0) -> tuple[DataFrame, DataFrame]:
    """Scores of movies and offsets of users that explain each other's ratings.

    ``rated`` has a row per user and movie with the number ``n`` and ``total`` of
    its ratings. In each round a movie's score is the mean of its ratings less
    their users' offsets, and then a user's offset the mean of their ratings less
    the movies' scores. With ``damping``, each mean counts so many zeros more.
    Every round is saved, so plans don't grow; a score or offset is one row.
    """
    def means(key: str, given: DataFrame | None, other: str, value: str) -> DataFrame:
        known = rated if given is None else rated.join(given, other)
        rest = F.col("total") if given is None else F.col("total") - F.col("n") * F.col("value")
        return _saved(known.groupBy(key).agg((F.sum(rest) / (F.sum("n") + damping)).alias("value")), value)

    offsets = None
    for _ in range(rounds):
        scores = means("movie_id", offsets, "user_id", "movie-scores")
        offsets = means("user_id", scores, "movie_id", "user-offsets")
    return scores, offsets


def _per_user_and_movie(ratings: DataFrame, value: Column | None = None) -> DataFrame:
    value = F.col("rating") if value is None else value
    return ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))


def rater_adjusted_movie_scores(ratings: DataFrame, movies: DataFrame, rounds: int = 10) -> DataFrame:
    """Plain mean of each movie's ratings, and its score once generous and harsh raters are evened out."""
    rated = _saved(_per_user_and_movie(starred(ratings)), "user-movie-ratings")
    scores, _ = _balanced(rated, rounds)
    plain = rated.groupBy("movie_id").agg(F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("avg_rating"))
    titled = plain.join(scores, "movie_id").join(movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select("movie_id", F.coalesce("title", F.lit("")).alias("title"), "n_ratings", "avg_rating", F.col("value").alias("score"))


# ------------------------------------------------------------ liked together

def likes(ratings: DataFrame) -> DataFrame:
    """Each user and movie that they gave four stars or more at least once."""
    return ratings.where(F.col("rating") >= LIKED).select("user_id", "movie_id").distinct()


def _liked_pairs(liked: DataFrame, paired: int) -> DataFrame:
    """Each user's pairs of liked movies, as ``a`` < ``b``.

    The likes of a user are dealt into parts, and every two parts meet under a
    key of their own. A user who likes very much is so many small pieces of work.
    """
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("user_id")) / paired)
    dealt = liked.select("user_id", "movie_id", parts.alias("parts"))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("movie_id"), F.col("parts")))
    low = dealt.select("user_id", F.col("movie_id").alias("x"), F.col("part").alias("low"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("high"))
    high = dealt.select("user_id", F.col("movie_id").alias("y"), F.explode(F.sequence(F.lit(0).cast("bigint"), "part")).alias("low"), F.col("part").alias("high"))
    pairs = low.join(high, ["user_id", "low", "high"]).where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y")))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def similar_movies(ratings: DataFrame, min_both: int = MIN_BOTH, paired: int = PAIRED_LIKES) -> DataFrame:
    """Both directions of each pair of movies that at least ``min_both`` users like.

    ``n_any`` users like one or both, and ``similarity`` is ``n_both`` over ``n_any``.
    """
    liked = _saved(likes(ratings), "likes")
    counts = liked.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_both)
    pairs = _liked_pairs(liked.join(counts.select("movie_id"), "movie_id", "left_semi"), paired)
    both = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_both)
    known = both.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    known = known.withColumn("n_any", F.col("n_a") + F.col("n_b") - F.col("n_both"))
    ways = F.array(*[F.struct(F.col(m).alias("movie_id"), F.col(o).alias("other_movie_id"), "n_both", "n_any") for m, o in ("ab", "ba")])
    return known.select(F.inline(ways)).withColumn("similarity", F.col("n_both") / F.col("n_any"))


def _ranked(df: DataFrame, key: str, order: list[Column], length: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= length)


def also_liked_movies(ratings: DataFrame, length: int = LIST_LENGTH, min_both: int = MIN_BOTH) -> DataFrame:
    """For each movie, the others with the highest similarity, ties by id."""
    return _similar_lists(ratings, length, min_both).select("movie_id", "rank", "other_movie_id", "n_both", "similarity")


def _similar_lists(ratings: DataFrame, length: int, min_both: int) -> DataFrame:
    return _ranked(similar_movies(ratings, min_both), "movie_id", [F.desc("similarity"), F.asc("other_movie_id")], length)


def movie_recommendations(ratings: DataFrame, movies: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """For each user, unrated movies that stand in the lists of the movies they like.

    A movie's score is the sum of its similarities over those lists, each rounded
    half up to four decimals from its exact value, so equal scores tie.
    """
    points = F.expr("(n_both * 20000 + n_any) div (2 * n_any)")
    lists = _similar_lists(ratings, length, MIN_BOTH).select("movie_id", "other_movie_id", points.alias("points"))
    scored = likes(ratings).join(lists, "movie_id").groupBy("user_id", F.col("other_movie_id").alias("movie_id")).agg(F.sum("points").alias("points"))
    unseen = scored.join(ratings.select("user_id", "movie_id").distinct(), ["user_id", "movie_id"], "left_anti")
    best = _ranked(unseen, "user_id", [F.desc("points"), F.asc("movie_id")], length)
    titled = best.join(movies.select("movie_id", "title"), "movie_id", "left")
    return titled.select("user_id", "rank", "movie_id", F.coalesce("title", F.lit("")).alias("title"), (F.col("points") / 10_000).alias("score"))


# ------------------------------------------------------------ predicted ratings

def _numbered(rows: DataFrame, key: str, name: str) -> DataFrame:
    """The different values of ``key``, numbered from 0 in ``name``, without gathering them."""
    spark = rows.sparkSession
    placed = _saved(rows.select(key).distinct().select(key, F.monotonically_increasing_id().alias("at")), "numbered")
    # The upper bits are the number of a partition, the lower ones count in it.
    sizes = placed.groupBy(F.shiftright("at", 33).alias("part")).agg(F.count(F.lit(1)).alias("n"))
    offsets, total = [], 0
    for row in sorted(sizes.collect()):
        offsets.append((row.part, total))
        total += row.n
    offsets = F.broadcast(spark.createDataFrame(offsets, "part long, before long"))
    inside = F.col("at") - F.shiftleft("part", 33)
    return placed.withColumn("part", F.shiftright("at", 33)).join(offsets, "part").select(key, (inside + F.col("before")).cast("int").alias(name))


def predict_ratings(known: DataFrame, wanted: DataFrame, factors: int = FACTORS, seed: int = 1) -> DataFrame:
    """``wanted`` with ``predicted``, the rating expected from what ``known`` ratings say.

    A prediction is the general mean, plus what the user and the movie usually
    add to it, plus how well their tastes match: factors learned by alternating
    least squares from what the offsets leave unexplained. Users and movies
    without known ratings add nothing. Predictions depend on user_id and movie_id
    alone and stay on the scale of half a star to five.
    """
    spark: SparkSession = known.sparkSession
    ensure_checkpoint_dir(spark)
    mean = known.agg(F.avg("rating")).first()[0]
    mean = 2.75 if mean is None else mean
    rated = _saved(_per_user_and_movie(known, F.col("rating") - mean), "learned-ratings")
    movies, users = _balanced(rated, OFFSET_ROUNDS, DAMPING)
    movies = movies.withColumnRenamed("value", "movie_offset").join(_numbered(movies, "movie_id", "movie"), "movie_id")
    users = users.withColumnRenamed("value", "user_offset").join(_numbered(users, "user_id", "user"), "user_id")
    movies, users = _saved(movies, "movie-offsets"), _saved(users, "user-offsets")

    rest = rated.join(movies, "movie_id").join(users, "user_id").select(
        "user", "movie", (F.col("total") / F.col("n") - F.col("movie_offset") - F.col("user_offset")).alias("rest"))
    match = F.lit(0.0)
    asked = wanted.join(movies, "movie_id", "left").join(users, "user_id", "left")
    if not rated.isEmpty():
        model = ALS(rank=factors, maxIter=FACTOR_ROUNDS, regParam=FACTOR_PENALTY, seed=seed, userCol="user", itemCol="movie", ratingCol="rest").fit(rest)
        of_users, of_movies = model.userFactors.toDF("user", "user_factors"), model.itemFactors.toDF("movie", "movie_factors")
        asked = asked.join(of_users, "user", "left").join(of_movies, "movie", "left")
        products = F.zip_with("user_factors", "movie_factors", lambda a, b: a.cast("double") * b)
        match = F.coalesce(F.aggregate(products, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))
    guess = F.lit(mean) + F.coalesce("movie_offset", F.lit(0.0)) + F.coalesce("user_offset", F.lit(0.0)) + match
    return asked.select(*[F.col(c) for c in wanted.columns], F.least(F.greatest(guess, F.lit(0.5)), F.lit(5.0)).alias("predicted"))


def predict_later_ratings(ratings: DataFrame, since: int) -> DataFrame:
    """Learn from ratings before ``since`` (epoch seconds) and undated ones, and predict the others."""
    later = F.coalesce(F.col("ts") >= since, F.lit(False))
    ratings = starred(ratings)
    wanted = ratings.where(later).select("file", "line_no", "user_id", "movie_id", "rating")
    return predict_ratings(ratings.where(~later), wanted)
