"""How raters come back: cohorts by first month, and spells of activity.

Both reduce ratings to one row per rater and month, or per rater, day and movie,
before anything is compared, so a rater with very many ratings is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Epoch seconds of the years 1970 to 9999 (UTC).
DATED = (0, 253402300799)
DAY = 86_400
SESSION_GAP = 30 * DAY


def dated_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings whose timestamp falls in the years 1970 to 9999."""
    return ratings.where(F.col("ts").between(*DATED))


def _day(ts: str) -> Column:
    return F.floor(F.col(ts) / DAY).cast("int")


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per month of first rating and number of months since: how many of those raters rated again.

    Months are calendar months in UTC. A row exists where at least one rater of
    the cohort was active; ``share`` is their part of the cohort.
    """
    date = F.date_from_unix_date(_day("ts"))
    months = dated_ratings(ratings).select("user_id", (F.year(date) * 12 + F.month(date) - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    active = months.select(first.alias("first"), (F.col("month") - first).cast("bigint").alias("months_later"))
    counts = active.groupBy("first", "months_later").agg(F.count(F.lit(1)).alias("n_raters"))
    # Every rater of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_raters"))).over(Window.partitionBy("first"))
    return counts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort_month"),
        "months_later", "n_raters", size.alias("cohort_size"), (F.col("n_raters") / size).alias("share"),
    )


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Spells of activity of each rater: a new one starts after a pause of more than ``gap`` seconds.

    ``gap`` is a day or more, so that the ratings of one day always belong
    together; sessions are then found among days, of which a rater has a bounded
    number. Line order plays no part.
    """
    if gap < DAY:
        raise ValueError("gap must be at least a day")
    rated = dated_ratings(ratings).groupBy("user_id", _day("ts").alias("day"), "movie_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n")
    )
    days = rated.groupBy("user_id", "day").agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag("end_ts").over(by_day)
    days = days.withColumn("opens", F.when(before.isNull() | (F.col("start_ts") - before > gap), F.col("start_ts")))
    days = days.select("user_id", "day", F.max("opens").over(by_day).alias("session"))
    return rated.join(days, ["user_id", "day"]).groupBy("user_id", F.col("session").alias("start_ts")).agg(
        F.max("end_ts").alias("end_ts"), F.sum("n").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies")
    )


def _with_earlier(rows: DataFrame, rated: DataFrame, key: str, prefix: str) -> DataFrame:
    """``rows`` with the number and mean of the ratings in ``rated`` that their ``key`` has before their moment.

    ``rows`` has one row per rating. Running sums are taken over the ratings of a
    day and over days, so that a key with very many ratings is not one sequence.
    The rows are dealt out once, by key and day.
    """
    day = F.expr(f"ts div {DAY}").alias("day")
    counted = [F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")]
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rated.select(key, "rating", day).groupBy(key, "day").agg(*counted)
    days = days.select(key, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_days") for c in ("n", "total")])

    before = Window.partitionBy(key, "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.select("*", day).select(
        "*", F.count(F.lit(1)).over(before).alias("n_today"), F.coalesce(F.sum("rating").over(before), F.lit(0)).alias("total_today"))
    # Ratings are positive, so the first row of a moment has the least sums: those before it.
    moment = Window.partitionBy(key, "day", "ts")
    found = inside.select("*", F.min("n_today").over(moment).alias("n_before"), F.min("total_today").over(moment).alias("total_before"))
    n, total = F.col("n_days") + F.col("n_before"), F.col("total_days") + F.col("total_before")
    return found.join(days, [key, "day"]).select(
        *rows.columns, n.cast("bigint").alias(f"{prefix}_n"), F.when(n > 0, total / n).alias(f"{prefix}_avg"))


def rating_history_features(ratings: DataFrame) -> DataFrame:
    """Each dated rating of half a star to five, with what was known before about its user and movie.

    Only ratings with a smaller timestamp count as known, wherever their lines stand.
    """
    rated = ratings.where(F.col("ts").isNotNull() & F.col("rating").between(0.5, 5.0))
    found = _with_earlier(_with_earlier(rated, rated, "user_id", "user"), rated, "movie_id", "movie")
    return found.select("file", "line_no", "user_id", "movie_id", "rating", "ts", "user_n", "user_avg", "movie_n", "movie_avg")
