"""Whole-table invariants on the sf0.01 tables, and the rating parser against a
plain-Python reading of the same rules on generated lines."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstats.operators import ingest, stats, words
from reelstats.sources.lines import tables_in
from tests.conftest import folder, lines_of


def _tables(spark):
    f = folder("sf0.01")
    return tables_in(spark, f, "rating_lines"), tables_in(spark, f, "movie_lines"), tables_in(spark, f, "user_lines")


def test_counts_add_up(spark):
    rating_lines, movie_lines, user_lines = _tables(spark)
    ratings = ingest.ingest_ratings(rating_lines)
    movies = ingest.ingest_movies(movie_lines)
    users = ingest.ingest_users(user_lines)
    n = ratings.count()
    assert ingest.rating_line_rejects(rating_lines).count() + n == rating_lines.count()
    assert stats.movie_rating_stats(ratings, movies).agg(F.sum("n_ratings")).first()[0] == n
    assert stats.rating_value_counts(ratings).agg(F.sum("n")).first()[0] == n
    assert stats.movie_ratings_by_age_group(ratings, users, movies).count() == movies.count()
    assert ingest.movie_line_rejects(movie_lines).count() + movies.count() == movie_lines.count()
    assert ingest.user_line_rejects(user_lines).count() + users.count() == user_lines.count()
    hist = stats.movie_rating_histogram(ratings).groupBy("movie_id").agg(F.sum("n").alias("n"))
    per_movie = ratings.groupBy("movie_id").count()
    assert hist.join(per_movie, "movie_id").where(F.col("n") != F.col("count")).count() == 0


def test_word_totals(spark):
    lines = tables_in(spark, folder("sf0.01"), "text_lines")
    tokens = lines.select(F.sum(F.size(words.words(F.col("value")))).alias("t")).first()["t"]
    assert words.word_count(lines).agg(F.sum("n")).first()[0] == tokens
    per_file = words.word_count_per_file(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert sorted(per_file.collect()) == sorted(words.word_count(lines).collect())


# ---------------------------------------------------- property: the parser

_CTRL = "".join(chr(c) for c in range(0x21))
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_NON_FINITE = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)
_HEADERS = ("userId", "UserID", "movieId", "MovieID")


def _python_rating(line: str):
    """The rating-line rules, read plainly: (reason, user, movie, rating, ts)."""
    t = line.strip(_CTRL)
    if t == "":
        return ("blank",)
    if t.startswith(_HEADERS):
        return ("header",)
    parts = t.rstrip(",").split(",")
    if len(parts) < 3:
        return ("too_few_fields",)
    fields = [p.strip(_CTRL) for p in parts]
    r = fields[2]
    if _NUMBER.fullmatch(r):
        value = float(r)
        if math.isinf(value) or math.isnan(value):
            return ("non_finite_rating",)
    elif _NON_FINITE.fullmatch(r):
        return ("non_finite_rating",)
    else:
        return ("bad_rating",)
    ts = fields[3] if len(fields) > 3 else None
    ts = int(ts) if ts is not None and re.fullmatch(r"[+-]?[0-9]+", ts) and abs(int(ts)) < 2**63 else None
    return (None, fields[0], fields[1], value, ts)


_piece = st.sampled_from(
    ["1", "9", "007", "user7", "4.0", "3.456", "-1.0", "1e2", "NaN", "inf", "-Infinity", "abc", "4..0", "",
     " ", "\t", "\u000b", " ", "12x", "1500933056", "userId", "movieId"]
)
_line = st.lists(_piece, min_size=0, max_size=6).map(lambda ps: ",".join(ps)) | st.lists(
    _piece, min_size=0, max_size=8
).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=1, max_size=200))
def test_rating_parser_matches_plain_reading(spark, lines):
    # Made-up lines for the test: random mixes of ids, numbers, junk and padding.
    df = lines_of(spark, "\n".join(lines).replace("\r", ""))
    text = "\n".join(lines).replace("\r", "").split("\n")
    got = {r["line_no"]: r for r in ingest.classify_rating_lines(df).collect()}
    for i, line in enumerate(text, start=1):
        want = _python_rating(line)
        row = got[i]
        assert row["reason"] == want[0], (line, row)
        if want[0] is None:
            assert (row["user_id"], row["movie_id"], row["rating"], row["ts"]) == want[1:], (line, row)


def test_late_lines_across_chunks_match_reference(spark):
    # Small chunks make every file span many chunks, so the chunk edges are exercised.
    from reelstats.plans.reference_sql import reference_sql
    from tests.compare import compare

    f = folder("sf0.01")
    ratings = ingest.ingest_ratings(tables_in(spark, f, "rating_lines"))
    assert compare(stats.late_rating_lines(ratings, chunk_lines=997), reference_sql()["late_rating_lines"], f) is None


def _python_movie(line: str):
    """The movie-line rules, read plainly: (reason, movie_id, title, genres)."""
    t = line.strip(_CTRL)
    if t == "":
        return ("blank",)
    if t.startswith(_HEADERS):
        return ("header",)
    parts = t.split(",", 2)
    movie_id = parts[0].strip(_CTRL)
    if len(parts) < 2 or movie_id == "":
        return ("too_few_fields",)
    genres = parts[2].strip(_CTRL) if len(parts) > 2 else None
    return (None, movie_id, parts[1].strip(_CTRL), genres)


_movie_piece = st.sampled_from(
    ["1", "20", " Heist", " The (2003)", "Crime|Drama", " Comedy||Comedy ", "Café", "夜の街", "", " ", "\t",
     "movieId", "(no genres listed)", "Horror|"]
)
_movie_line = st.lists(_movie_piece, min_size=0, max_size=5).map(lambda ps: ",".join(ps))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_movie_line, min_size=1, max_size=150))
def test_movie_parser_matches_plain_reading(spark, lines):
    # Made-up catalogue lines for the test: ids, titles and genre lists mixed with padding and commas.
    got = {r["line_no"]: r for r in ingest.classify_movie_lines(lines_of(spark, "\n".join(lines))).collect()}
    for i, line in enumerate(lines, start=1):
        want = _python_movie(line)
        row = got[i]
        assert row["reason"] == want[0], (line, row)
        if want[0] is None:
            assert (row["movie_id"], row["title"], row["genres"]) == want[1:], (line, row)


def _python_user(line: str, min_fields: int = 2):
    """The user-line rules, read plainly: (reason, user_id, gender, age)."""
    t = line.strip(_CTRL)
    if t == "":
        return ("blank",)
    if t.startswith(_HEADERS):
        return ("header",)
    fields = [p.strip(_CTRL) for p in t.rstrip(",").split(",")]
    if len(fields) < min_fields or fields[0] == "":
        return ("too_few_fields",)
    age = fields[2] if len(fields) > 2 else None
    age = int(age) if age is not None and re.fullmatch(r"[+-]?[0-9]+", age) and -2**31 <= int(age) < 2**31 else None
    return (None, fields[0], fields[1], age)


_user_piece = st.sampled_from(
    ["1", "537", " M ", "f", "X", "", " ", "\t", "25", "25.0", "-47", "135", "unknown", "99999999999", "48067",
     "UserID", "48067-1234"]
)
_user_line = st.lists(_user_piece, min_size=0, max_size=6).map(lambda ps: ",".join(ps))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_user_line, min_size=1, max_size=150))
def test_user_parser_matches_plain_reading(spark, lines):
    # Made-up user lines for the test: ids, genders and ages mixed with padding and bad ages.
    got = {r["line_no"]: r for r in ingest.classify_user_lines(lines_of(spark, "\n".join(lines))).collect()}
    for i, line in enumerate(lines, start=1):
        want = _python_user(line)
        row = got[i]
        assert row["reason"] == want[0], (line, row)
        if want[0] is None:
            assert (row["user_id"], row["gender"], row["age"]) == want[1:], (line, row)


def _python_pair(line: str):
    """The stage-pair rules, read plainly: None for a dropped line, else (key, value)."""
    t = line.strip(_CTRL)
    if t == "":
        return None
    parts = re.split("\t+", t)
    if len(parts) < 2:
        parts = re.split("[ \t\n\r\f\u000b]+", t)
    if len(parts) < 2:
        return None
    return (parts[0].strip(_CTRL), parts[1].strip(_CTRL))


_pair_piece = st.sampled_from(["1043", "Drama", "F:3.5", "4.0:25", "x", "", " ", "\t", "\t\t", "  ", "\u000b", "NaN"])
_pair_line = st.lists(_pair_piece, min_size=0, max_size=6).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_pair_line, min_size=1, max_size=150))
def test_pair_parser_matches_plain_reading(spark, lines):
    # Made-up stage lines for the test: keys and values joined by runs of tabs and spaces.
    got = {r["line_no"]: (r["key"], r["value"]) for r in ingest.ingest_key_values(lines_of(spark, "\n".join(lines))).collect()}
    for i, line in enumerate(lines, start=1):
        assert got.get(i) == _python_pair(line), (line, got.get(i))
