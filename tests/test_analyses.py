"""Edge cases worked out by hand: a tie, the support threshold, age bounds,
gender spellings, repeated and empty genres, and unmatched keys."""

import pytest

from reelstats.operators import ingest, stats, words
from tests.conftest import lines_of

# Made-up movies, users and ratings for the test.
MOVIES = """9, Alpha, Drama|Comedy
10, Beta, Drama
11, Gamma, Comedy||Comedy
12, Delta, Horror"""

USERS = """1, M, 17
2, f, 18
3, F, 34
4, m, 35
5, X, 49
6, F, 50"""

RATINGS = """1, 9, 5.0, 100
2, 9, 4.0, 101
3, 9, 4.0, 102
4, 9, 4.0, 103
5, 9, 3.0, 104
2, 10, 4.0, 105
3, 10, 4.0, 106
4, 10, 4.0, 107
5, 10, 4.5, 108
6, 10, 3.5, 109
5, 11, 5.0, 110
7, 11, 4.0, 111
1, 99, 2.0, 112"""


@pytest.fixture()
def tables(spark):
    return (
        ingest.ingest_ratings(lines_of(spark, RATINGS)),
        ingest.ingest_movies(lines_of(spark, MOVIES)),
        ingest.ingest_users(lines_of(spark, USERS)),
    )


def keyed(df, key="movie_id"):
    return {r[key]: tuple(r[c] for c in df.columns if c != key) for r in df.collect()}


def test_movie_rating_stats(tables):
    ratings, movies, _ = tables
    assert keyed(stats.movie_rating_stats(ratings, movies)) == {
        "10": ("Beta", 4.0, 5), "11": ("Gamma", 4.5, 2), "12": ("Delta", None, 0),
        "9": ("Alpha", 4.0, 5), "99": ("", 2.0, 1),
    }


def test_top_rated_movie_tie_and_threshold(tables):
    ratings, movies, _ = tables
    assert [r["movie_id"] for r in stats.top_rated_movie(ratings, movies).collect()] == ["10"]
    assert [r["movie_id"] for r in stats.top_rated_movie(ratings, movies, 2).collect()] == ["11"]
    assert stats.top_rated_movie(ratings, movies, 6).collect() == []
    top = stats.top_k_rated_movies(ratings, movies, k=10, min_ratings=1).collect()
    assert [(r["rank"], r["movie_id"]) for r in top] == [(1, "11"), (2, "10"), (3, "9"), (4, "99")]


def test_genre_rating_stats_counts_repeated_entries(tables):
    ratings, movies, _ = tables
    got = keyed(stats.genre_rating_stats(ratings, movies), "genre")
    assert set(got) == {"Comedy", "Drama"}
    assert got["Comedy"][1] == 9 and got["Comedy"][0] == pytest.approx(38 / 9)
    assert got["Drama"] == (4.0, 10)


def test_movie_ratings_by_gender(tables):
    ratings, movies, users = tables
    got = keyed(stats.movie_ratings_by_gender(ratings, users, movies))
    assert got["10"][0] == "Beta" and got["10"][1] == 4.0 and got["10"][2] == pytest.approx(11.5 / 3)
    assert got["11"] == ("Gamma", 0.0, 0.0)
    assert got["9"] == ("Alpha", 4.5, 4.0)
    assert got["99"] == ("99", 2.0, 0.0)
    assert "12" not in got


def test_movie_ratings_by_age_group(tables):
    ratings, movies, users = tables
    got = keyed(stats.movie_ratings_by_age_group(ratings, users, movies))
    assert got == {
        "10": ("Beta", 0.0, 4.0, 4.25, 3.5),
        "11": ("Gamma", 0.0, 0.0, 5.0, 0.0),
        "12": ("Delta", 0.0, 0.0, 0.0, 0.0),
        "9": ("Alpha", 5.0, 4.0, 3.5, 0.0),
    }


def test_word_count_keeps_case_and_punctuation(spark):
    text = lines_of(spark, "a b\ta  A a,\n\n x\u000by　 z")
    got = keyed(words.word_count(text), "word")
    assert got == {"A": (1,), "a": (2,), "a,": (1,), "b": (1,), " x\u000by　": (1,), "z": (1,)}


def test_unknown_and_unrated(tables):
    ratings, movies, users = tables
    assert keyed(stats.unknown_key_ratings(ratings, movies, "movie_id")) == {"99": (1,)}
    assert keyed(stats.unknown_key_ratings(ratings, users, "user_id"), "user_id") == {"7": (1,)}
    assert keyed(stats.unrated_movies(ratings, movies)) == {"12": ("Delta",)}


def test_results_do_not_depend_on_partitioning(spark, tables):
    ratings, movies, users = tables
    base = sorted(stats.movie_ratings_by_gender(ratings, users, movies).collect())
    spread = sorted(stats.movie_ratings_by_gender(ratings.repartition(7), users.repartition(3), movies).collect())
    assert base == spread


def test_release_year_and_monthly_activity(spark):
    movies = ingest.ingest_movies(lines_of(spark, "1, Old (1999), Drama\n2, Undated, Drama\n3, Twin (1999)\n4, Late, The (2001), War"))
    ratings = ingest.ingest_ratings(lines_of(spark, "\n".join([
        "7, 1, 4.0, 0",            # 1970-01
        "8, 1, 2.0, 2678399",      # 1970-01-31 23:59:59
        "7, 3, 5.0, 2678400",      # 1970-02
        "7, 2, 1.0",               # no timestamp
        "9, 4, 3.0, -1",           # 1969-12
        "9, 4, 3.0, 99999999999999999",  # out of date range
    ])))
    years = keyed(stats.release_year_rating_stats(ratings, movies), "year")
    assert years == {1999: (11.0 / 3, 3, 2)}
    months = keyed(stats.monthly_rating_activity(ratings), "month")
    assert months == {"1970-01": (2, 3.0, 2), "1970-02": (1, 5.0, 1), "1969-12": (1, 3.0, 1)}


def test_custom_age_bounds(tables):
    ratings, movies, users = tables
    df = stats.movie_ratings_by_age_group(ratings, users, movies, bounds=(30,))
    assert df.columns == ["movie_id", "title", "avg_0_30", "avg_30_plus"]
    title, young, old = keyed(df)["9"]
    assert (title, young) == ("Alpha", 4.5) and old == pytest.approx(11 / 3)


def test_equal_means_tie_whatever_the_order(spark):
    # Made-up ratings: both movies have the same five, in another order.
    stars = [3.46, 4.1, 2.7, 4.96, 3.3]
    rows = [("10", r) for r in stars] + [("9", r) for r in sorted(stars)]
    ratings = spark.createDataFrame(rows, "movie_id string, rating double").coalesce(1)
    movies = spark.createDataFrame([("10", "A"), ("9", "B")], "movie_id string, title string")
    assert [r.movie_id for r in stats.top_rated_movie(ratings, movies).collect()] == ["10"]
