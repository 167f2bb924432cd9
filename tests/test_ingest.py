import pytest

from reelstats.operators import ingest
from tests.conftest import lines_of


def by_line(df):
    return {r["line_no"]: r for r in df.collect()}


def test_rating_lines_kept_and_rejected(spark):
    # Made-up lines for the test, dirty on purpose.
    text = "\n".join([
        "1, 9, 4.0, 100",          # 1 plain
        "",                         # 2 blank
        "userId,movieId,rating,timestamp",  # 3 header
        "1, 9",                     # 4 too few
        "1, 9, , 5",                # 5 empty rating
        "1, 9, 4.0",                # 6 three fields
        "1,9,4.0,",                 # 7 trailing comma
        "1, 9, abc, 5",             # 8 bad
        "1, 9, NaN, 5",             # 9 non-finite
        "1, 9, -Infinity, 5",       # 10 non-finite
        "1, 9, inf, 5",             # 11 non-finite
        "user7, 0537, 3.456, 12x",  # 12 ids as text, ts with letters
        "  59 ,99,\t5.0 , 1328701573 \t",  # 13 padded
        "1, 9, 7.5, 1, extra, fields",     # 14 out of range kept, extras ignored
        "1, 9, 4..0, 5",            # 15 bad
        "24289,17056,4,1500933056", # 16 other form
        " \t ",                     # 17 white space only
        "1, 9, 1e2, 5",             # 18 exponent
    ])
    lines = lines_of(spark, text)
    classified = by_line(ingest.classify_rating_lines(lines))
    reasons = {k: v["reason"] for k, v in classified.items()}
    assert reasons == {
        1: None, 2: "blank", 3: "header", 4: "too_few_fields", 5: "bad_rating", 6: None, 7: None,
        8: "bad_rating", 9: "non_finite_rating", 10: "non_finite_rating", 11: "non_finite_rating",
        12: None, 13: None, 14: None, 15: "bad_rating", 16: None, 17: "blank", 18: None,
    }
    kept = by_line(ingest.ingest_ratings(lines))
    assert kept[12]["user_id"] == "user7" and kept[12]["movie_id"] == "0537"
    assert kept[12]["rating"] == 3.456 and kept[12]["ts"] is None
    assert (kept[13]["user_id"], kept[13]["movie_id"], kept[13]["rating"], kept[13]["ts"]) == ("59", "99", 5.0, 1328701573)
    assert kept[14]["rating"] == 7.5
    assert kept[6]["ts"] is None and kept[7]["ts"] is None
    assert kept[16]["rating"] == 4.0 and kept[18]["rating"] == 100.0
    four = by_line(ingest.ingest_ratings(lines, min_fields=4))
    assert 6 not in four and 7 not in four and 12 in four
    rejects = ingest.rating_line_rejects(lines)
    assert rejects.count() + len(kept) == lines.count()


def test_fail_on_bad_raises_and_short_lines_do_not(spark):
    with pytest.raises(Exception, match="bad rating"):
        ingest.ingest_ratings(lines_of(spark, "1, 9, 4.0, 1\n1, 9, abc, 5"), on_bad="fail").collect()
    ok = ingest.ingest_ratings(lines_of(spark, "1, 9, 4.0, 1\n\n1, 9\nuserId,movieId"), on_bad="fail")
    assert ok.count() == 1


def test_movie_lines_split_at_first_two_commas(spark):
    # Made-up catalogue lines for the test, dirty on purpose.
    text = "\n".join([
        "movieId,title,genres",
        "20, Heist, The (2003), Crime",
        "21, Solo",
        "22, A Movie: Two, Comedy",
        "23",
        ", NoId, Drama",
        "24,",
        "",
        "25, Café, Drama|Comedy",
    ])
    lines = lines_of(spark, text)
    movies = {r["movie_id"]: r for r in ingest.ingest_movies(lines).collect()}
    assert (movies["20"]["title"], movies["20"]["genres"]) == ("Heist", "The (2003), Crime")
    assert (movies["21"]["title"], movies["21"]["genres"]) == ("Solo", None)
    assert movies["22"]["title"] == "A Movie: Two"
    assert (movies["24"]["title"], movies["24"]["genres"]) == ("", None)
    assert movies["25"]["title"] == "Café"
    assert set(movies) == {"20", "21", "22", "24", "25"}
    rest = {r["movie_id"]: r["title"] for r in ingest.ingest_movies(lines, title_mode="rest").collect()}
    assert rest["20"] == "Heist, The (2003), Crime"
    rejects = {r["line_no"]: r["reason"] for r in ingest.movie_line_rejects(lines).collect()}
    assert rejects == {1: "header", 5: "too_few_fields", 6: "too_few_fields", 8: "blank"}


def test_later_line_wins_across_files(spark):
    first = lines_of(spark, "5, Old, Drama\n6, Keep, Horror", file="movies_0000.txt")
    second = lines_of(spark, "5, New,", file="movies_0001.txt")
    lines = first.unionByName(second)
    movies = {r["movie_id"]: r for r in ingest.ingest_movies(lines).collect()}
    assert (movies["5"]["title"], movies["5"]["genres"]) == ("New", "")
    rejects = ingest.movie_line_rejects(lines).collect()
    assert [(r["file"], r["reason"]) for r in rejects] == [("movies_0000.txt", "superseded")]


def test_user_lines(spark):
    # Made-up user lines for the test, dirty on purpose.
    text = "\n".join([
        "UserID,Gender,Age,Occupation,Zip-code",
        "1, M, 17, 10, 48067",
        "2,  f , 25.0",
        "3, X, unknown",
        "4, F",
        "5, m, -47",
        "6, F,",
        "7",
        "8, F, 99999999999",
        "1, F, 30",
    ])
    lines = lines_of(spark, text)
    users = {r["user_id"]: r for r in ingest.ingest_users(lines).collect()}
    assert (users["1"]["gender"], users["1"]["age"]) == ("F", 30)
    assert (users["2"]["gender"], users["2"]["age"]) == ("f", None)
    assert users["3"]["age"] is None and users["4"]["age"] is None and users["8"]["age"] is None
    assert users["5"]["age"] == -47
    assert "7" not in users
    three = {r["user_id"] for r in ingest.ingest_users(lines, min_fields=3).collect()}
    assert "4" not in three and "6" not in three and "2" in three


def test_key_values(spark):
    # Made-up stage pairs for the test, dirty on purpose.
    text = "\n".join(["Drama\t4.0", "1043\t\tF:3.5", "1043 F:3.5", " 7 \t 4.0:25 ", "alone", "", "a\tb\tc"])
    pairs = ingest.ingest_key_values(lines_of(spark, text)).orderBy("line_no").collect()
    assert [(r["key"], r["value"]) for r in pairs] == [
        ("Drama", "4.0"), ("1043", "F:3.5"), ("1043", "F:3.5"), ("7", "4.0:25"), ("a", "b"),
    ]


def test_quality_summary_adds_up(spark):
    ratings = lines_of(spark, "1, 9, 4.0, 1\n\n1, 9, x, 2", file="r.txt")
    movies = lines_of(spark, "9, A, Drama\n9, B, Drama\nmovieId,title", file="m.txt")
    users = lines_of(spark, "1, M, 20\n2", file="u.txt")
    rows = {(r["source"], r["outcome"]): r["n"] for r in ingest.ingest_quality_summary(ratings, movies, users).collect()}
    assert rows == {
        ("ratings", "kept"): 1, ("ratings", "blank"): 1, ("ratings", "bad_rating"): 1,
        ("movies", "kept"): 1, ("movies", "superseded"): 1, ("movies", "header"): 1,
        ("users", "kept"): 1, ("users", "too_few_fields"): 1,
    }


def test_split_fields_and_drop_headers(spark):
    lines = lines_of(spark, "movieId,title\n 20, Heist, The (2003), Crime \n7")
    rows = ingest.split_fields(ingest.drop_headers(lines), ["id", "title", "rest"], limit=3).orderBy("line_no").collect()
    assert [(r["id"], r["title"], r["rest"], r["n_fields"]) for r in rows] == [
        ("20", "Heist", "The (2003), Crime", 3), ("7", None, None, 1),
    ]
